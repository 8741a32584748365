-- Undescribed tickers, each compared with every known one at every place.
WITH unknown AS (
    SELECT ticker, count(*) AS trades, min(date) AS first_date, max(date) AS last_date,
           regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS typed
    FROM stage_trades ANTI JOIN stage_metadata USING (ticker)
    GROUP BY ticker
)
SELECT * EXCLUDE typed, (
    SELECT first(known ORDER BY known <> typed, known)
    FROM (SELECT ticker AS known FROM stage_metadata)
    WHERE list_bool_or([
        left(known, place) = left(typed, place) AND (
            substr(known, place + 2) IN (substr(typed, place + 1), substr(typed, place + 2))
            OR substr(known, place + 1) = substr(typed, place + 2)
        )
        FOR place IN range(length(typed) + 1)
    ])
) AS suggestion
FROM unknown
