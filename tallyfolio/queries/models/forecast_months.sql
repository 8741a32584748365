-- The tickers and months that volatility_forecast scores, with the measured volatilities.
WITH measured AS (
    SELECT ticker, strftime(date, '%Y%m')::BIGINT AS month_id, stddev_samp(log_return) AS volatility
    FROM daily_returns
    WHERE plausible AND date >= DATE '2025-06-01'
    GROUP BY ALL
    HAVING count(*) >= 15 AND count(DISTINCT log_return) > 1
)
SELECT later.ticker, later.month_id, earlier.volatility AS previous, later.volatility AS actual
FROM measured AS later JOIN measured AS earlier ON earlier.ticker = later.ticker AND earlier.month_id = later.month_id - 1
