-- The latest response of each traded ticker, if it has both values.
SELECT tickers, asset_name, exchange_code, response_id
FROM fetched_metadata
WHERE upper(tickers) IN (SELECT ticker FROM all_tickers)
QUALIFY row_number() OVER (PARTITION BY upper(tickers) ORDER BY fetched_at DESC, response_id DESC) = 1
    AND asset_name <> '' AND exchange_code <> ''
