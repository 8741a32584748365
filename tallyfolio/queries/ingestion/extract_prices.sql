-- Fetched prices of held tickers.
SELECT response_id, dates, tickers, price
FROM fetched_prices
WHERE upper(tickers) IN (SELECT ticker FROM active_tickers)
