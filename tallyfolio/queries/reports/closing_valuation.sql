-- The valuation of the last day, with its gains.
SELECT *, market_value_on_cost_currency - cumulative_cost_base AS asset_gain,
       market_value_base - market_value_on_cost_currency AS fx_gain,
       market_value_base - cumulative_cost_base AS total_gain
FROM daily_valuation
WHERE date_id = 20251231
