-- Daily growth factors net of cash flows, chained.
WITH factors AS (
    SELECT date_id,
           if(lag(value_base) OVER days > 0,
              (value_base - (cost_base - lag(cost_base) OVER days)) / lag(value_base) OVER days, 1) AS day_factor
    FROM portfolio_value_over_time
    WINDOW days AS (ORDER BY date_id)
)
SELECT *, growth / max(growth) OVER (ORDER BY date_id) AS peak_ratio
FROM (SELECT *, product(day_factor) OVER (ORDER BY date_id) AS growth FROM factors)
