-- The annualised spread of each full window of twenty plausible returns.
SELECT ticker, date, stddev_samp(log_return) OVER recent * sqrt(252) AS volatility
FROM daily_returns
WHERE plausible
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
