-- Each description of a traded ticker, once for every currency it was traded in.
SELECT ticker_id, ticker, asset_name, exchange_code, currency_code
FROM (SELECT DISTINCT ticker, currency_code FROM stage_trades)
JOIN stage_metadata USING (ticker)
JOIN surrogate_key USING (ticker)
