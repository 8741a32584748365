-- Runs of equal descriptions per ticker, in order of fetching.
WITH cleaned AS (
    SELECT upper(regexp_replace(tickers, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ticker, asset_name,
           upper(regexp_replace(exchange_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS exchange,
           fetched_at, response_id
    FROM fetched_metadata
    WHERE asset_name <> '' AND exchange_code <> ''
), changes AS (
    SELECT *
    FROM cleaned
    QUALIFY [asset_name, exchange] IS DISTINCT FROM
        lag([asset_name, exchange]) OVER (PARTITION BY ticker ORDER BY fetched_at, response_id)
)
SELECT ticker, (row_number() OVER in_order)::INTEGER AS version, asset_name, exchange AS exchange_code,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY ticker ORDER BY fetched_at, response_id)
