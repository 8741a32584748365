-- The newest quote per ticker.
SELECT DISTINCT ON (ticker) ticker, date, price, response_id
FROM fetched_quotes
ORDER BY ticker, date DESC, fetched_at DESC, response_id DESC
