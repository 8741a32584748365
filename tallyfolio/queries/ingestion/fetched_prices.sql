-- The first quote of each sound, non-empty price response.
SELECT response_id, fetched_at, body ->> '$[0].date' AS dates, ticker AS tickers,
       try_cast(body ->> '$[0].adjClose' AS DOUBLE) AS price
FROM judged_responses
WHERE table_name = 'price_responses' AND reason IS NULL AND json_array_length(body) > 0
