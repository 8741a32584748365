-- Distinct complete descriptions with cleaned codes.
SELECT DISTINCT
    upper(regexp_replace(tickers, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ticker,
    asset_name,
    upper(regexp_replace(exchange_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS exchange_code
FROM raw_asset_metadatas
WHERE tickers IS NOT NULL AND asset_name IS NOT NULL AND exchange_code IS NOT NULL
