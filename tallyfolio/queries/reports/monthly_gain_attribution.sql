-- Changes between the last days of consecutive months.
WITH month_ends AS (
    SELECT ticker, date_id // 100 AS month_id, market_value_base AS value, cumulative_cost_base AS cost,
           market_value_on_cost_currency - cost AS from_asset, value - market_value_on_cost_currency AS from_fx
    FROM daily_snapshot
    QUALIFY date_id = max(date_id) OVER (PARTITION BY date_id // 100)
)
SELECT ticker, month_id, lag(value, 1, 0) OVER months AS opening_value,
       cost - lag(cost, 1, 0) OVER months AS net_invested,
       from_asset - lag(from_asset, 1, 0) OVER months AS asset_gain,
       from_fx - lag(from_fx, 1, 0) OVER months AS fx_gain, value AS closing_value
FROM month_ends
WINDOW months AS (PARTITION BY ticker ORDER BY month_id)
