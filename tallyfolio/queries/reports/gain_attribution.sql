-- Each asset's gains on the last day.
SELECT ticker, currency_code, asset_gain, fx_gain, total_gain FROM closing_valuation
