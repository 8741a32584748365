-- The snapshot summed per day.
SELECT date_id, sum(market_value_base) AS value_base, sum(cumulative_cost_base) AS cost_base,
       value_base - cost_base AS total_gain
FROM daily_snapshot
GROUP BY date_id
