-- The ledger followed by the inbox's trades.
SELECT * FROM raw_transactions
UNION ALL SELECT trade_date, ticker, trade_price, currency_code, amount FROM read_trade_inbox
