-- Each day's lot and disposal as a range on the axis of units bought or sold.
SELECT ticker, date_id, amount > 0 AS is_lot, sum(abs(amount)) AS units, coalesce(sum(cost_base), 0) AS money,
       sum(sum(abs(amount))) OVER (PARTITION BY ticker, amount > 0 ORDER BY date_id) AS last_unit,
       last_unit - units AS first_unit
FROM trades_at_fx
WHERE amount <> 0
GROUP BY ticker, date_id, amount > 0
