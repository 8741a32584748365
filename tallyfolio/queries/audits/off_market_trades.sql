-- Booked trades more than a quarter away from the filled price of their day.
SELECT date_id, ticker, trade_price, amount, asset_price, trade_price / asset_price AS ratio
FROM booked_trades JOIN fact_asset_prices USING (date_id, ticker)
WHERE asset_price > 0 AND (ratio > 1.25 OR ratio < 0.75)
