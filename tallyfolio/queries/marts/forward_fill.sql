-- Each quoted ticker's last close on every day since its first.
SELECT days.date, ticker, price, daily_closes.date AS price_date
FROM (
    SELECT ticker, unnest(generate_series(min(date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM daily_closes
    GROUP BY ticker
) AS days
ASOF JOIN daily_closes USING (ticker, date)
