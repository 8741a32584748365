-- Each ticker's returns regressed on the mean return of their dates.
SELECT ticker, count(*) AS observations, regr_slope(log_return, market) AS beta,
       corr(log_return, market) AS correlation, stddev_samp(log_return) * sqrt(252) AS volatility
FROM (SELECT *, avg(log_return) OVER (PARTITION BY date) AS market FROM daily_returns WHERE plausible)
GROUP BY ticker
HAVING observations >= 60 AND count(DISTINCT log_return) > 1 AND count(DISTINCT market) > 1
