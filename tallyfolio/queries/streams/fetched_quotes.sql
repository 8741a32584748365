-- Fetched prices with a readable date, cleaned.
SELECT try_cast(regexp_extract(left(dates, 10), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS date, upper(tickers) AS ticker,
       price, fetched_at, response_id
FROM fetched_prices
WHERE date IS NOT NULL
