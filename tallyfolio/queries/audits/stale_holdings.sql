-- Held tickers whose last close is missing or more than five days old.
WITH held AS (
    SELECT ticker, sum(amount) AS units
    FROM stage_trades
    WHERE date BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
    GROUP BY ticker
    HAVING units > 1e-9
)
SELECT ticker, units, max(date) AS last_price_date, arg_max(price, date) AS last_price,
       (DATE '2025-12-31' - last_price_date)::INTEGER AS age_days
FROM held LEFT JOIN daily_closes USING (ticker)
GROUP BY ticker, units
HAVING age_days IS NULL OR age_days > 5
