-- The highest price of each ticker and date within the calendar's limits.
SELECT ticker, date, max(price) AS price
FROM stage_prices
WHERE date BETWEEN DATE '2000-01-01' AND (SELECT as_of FROM valuation_day)
GROUP BY ALL
