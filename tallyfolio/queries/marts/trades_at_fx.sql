-- Booked trades within the calendar, at their day's rate.
SELECT date_id, ticker, currency_code, trade_price, amount, currency_rate,
       trade_price * amount AS cost, cost / nullif(currency_rate, 0) AS cost_base
FROM booked_trades JOIN unambiguous_assets USING (ticker) JOIN fact_fx_rates USING (date_id, currency_code)
