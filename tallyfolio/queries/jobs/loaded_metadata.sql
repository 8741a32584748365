-- The descriptions that a load stores, chosen by the ledger with the inbox's trades already in it.
WITH raw_transactions AS (SELECT * FROM sink_append)
SELECT tickers, asset_name, exchange_code FROM ({{extract_metadata}})
