-- The prices that a load appends, chosen by the ledger with the inbox's trades already in it.
WITH raw_transactions AS (SELECT * FROM sink_append)
SELECT dates, tickers, price::VARCHAR AS price FROM ({{extract_prices}})
