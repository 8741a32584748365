-- Converted trades summed per day and ticker.
SELECT date_id, ticker, count(*) AS trades, sum(amount) AS daily_amount, sum(cost) AS daily_cost,
       coalesce(sum(cost_base), 0) AS daily_cost_base
FROM trades_at_fx
GROUP BY ALL
