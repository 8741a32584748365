-- The last close on or before each day of the grid.
SELECT date_id || ':' || ticker AS asset_price_id, date_id, ticker_id, ticker, price AS asset_price
FROM asset_day_grid
JOIN dim_date USING (date_id)
JOIN unambiguous_assets USING (ticker)
ASOF LEFT JOIN daily_closes USING (ticker, date)
