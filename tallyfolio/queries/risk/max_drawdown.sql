-- The earliest deepest fall per ticker, and the quotes that bracket it.
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY date) AS peak, 1 - price / peak AS depth FROM usable_quotes
), worst AS (
    SELECT DISTINCT ON (ticker) ticker, depth, peak, if(depth > 0, date, NULL) AS trough_date
    FROM falls
    ORDER BY ticker, depth DESC, date
)
SELECT ticker, depth AS max_drawdown, min(date) FILTER (date <= trough_date AND price = peak) AS peak_date,
       trough_date, min(date) FILTER (date > trough_date AND price >= peak) AS recovery_date
FROM worst JOIN usable_quotes USING (ticker)
GROUP BY ticker, depth, trough_date
