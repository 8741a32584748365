-- Consecutive price dates with two or more weekdays between them, counted one by one.
SELECT *, len([
    day FOR day IN range(last_date + 1, next_date, INTERVAL 1 DAY) IF isodow(day) <= 5
])::INTEGER AS missing_weekdays
FROM (
    SELECT ticker, date AS last_date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM daily_closes
)
WHERE missing_weekdays >= 2
