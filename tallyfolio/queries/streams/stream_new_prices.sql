-- Fetched quotes that are not among the staged prices.
SELECT date, ticker, price FROM fetched_quotes EXCEPT SELECT date, ticker, price FROM stage_prices
