-- The keys and the six measures of the valuation.
SELECT * EXCLUDE (asset_name, exchange_code, currency_code, asset_price, currency_rate) FROM daily_valuation
