-- The name and exchange in each sound metadata response.
SELECT response_id, fetched_at, ticker AS tickers,
       body ->> 'name' AS asset_name, body ->> 'exchangeCode' AS exchange_code
FROM judged_responses
WHERE table_name = 'metadata_responses' AND reason IS NULL
