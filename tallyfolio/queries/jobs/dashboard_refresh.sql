-- The totals of the last day.
SELECT date_id, count_if(cumulative_amount > 0)::BIGINT AS assets_held,
       sum(market_value_base) AS value_base, sum(cumulative_cost_base) AS cost_base,
       sum(market_value_on_cost_currency) - cost_base AS asset_gain,
       value_base - sum(market_value_on_cost_currency) AS fx_gain,
       value_base - cost_base AS total_gain
FROM closing_valuation
GROUP BY date_id
