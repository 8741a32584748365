-- The first 64 bits of each traded ticker's MD5 digest, as a signed number.
SELECT ticker, ('0x' || md5(ticker)[:16])::UBIGINT::BIT::BIGINT AS ticker_id FROM all_tickers
