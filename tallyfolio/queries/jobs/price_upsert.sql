-- The highest staged price per day, overridden by the latest fetched one.
WITH stored AS (
    SELECT date, ticker, max(price) AS old_price FROM stage_prices GROUP BY ALL
), fetched AS (
    SELECT date, ticker, last(price ORDER BY fetched_at, response_id) AS new_price
    FROM fetched_quotes SEMI JOIN active_tickers USING (ticker)
    GROUP BY ALL
)
SELECT date, ticker, coalesce(new_price, old_price) AS price, old_price,
       CASE WHEN old_price IS NULL THEN 'inserted' WHEN price <> old_price THEN 'updated' ELSE 'unchanged' END AS action
FROM stored FULL JOIN fetched USING (date, ticker)
