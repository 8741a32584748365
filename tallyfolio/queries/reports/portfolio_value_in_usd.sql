-- Value at each day's dollar rate, and cost at the rates of the trade days.
WITH dollar AS (
    SELECT date, rate AS usd_rate FROM stage_fx_rates WHERE currency_code = 'USD' AND date >= DATE '2000-01-01'
), invested AS (
    SELECT date_id, sum(cost_base) AS invested_base FROM trades_at_fx GROUP BY date_id
)
SELECT date_id, usd_rate, coalesce(value_base * usd_rate, 0) AS value_usd,
       coalesce(sum(invested_base * usd_rate) OVER (ORDER BY date_id), 0) AS cost_usd
FROM portfolio_value_over_time
JOIN dim_date USING (date_id)
LEFT JOIN invested USING (date_id)
ASOF LEFT JOIN dollar USING (date)
