-- Each asset's share of the last day's value.
SELECT ticker, asset_name, exchange_code, currency_code, market_value_base AS value_base,
       value_base / nullif(sum(market_value_base) OVER (), 0) AS weight, total_gain
FROM closing_valuation
