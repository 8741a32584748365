-- Runs of calendar days on one side: within a run, the date minus the row number is constant.
WITH traded AS (
    SELECT ticker, date, sum(amount) AS amount
    FROM stage_trades
    WHERE date BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
    GROUP BY ALL
), days AS (
    SELECT ticker, unnest(generate_series(min(date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM traded
    GROUP BY ticker
), positions AS (
    SELECT ticker, date, sum(amount) OVER (PARTITION BY ticker ORDER BY date) AS units
    FROM days LEFT JOIN traded USING (ticker, date)
), runs AS (
    SELECT *, if(units > 0, 'long', 'short') AS side,
           date - (row_number() OVER (PARTITION BY ticker, units > 0 ORDER BY date))::INTEGER AS run
    FROM positions
    WHERE abs(units) > 1e-9
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, side, end_date = DATE '2025-12-31' AS is_open,
       count(*)::INTEGER AS days, max(abs(units)) AS peak_units
FROM runs
GROUP BY ticker, side, run
