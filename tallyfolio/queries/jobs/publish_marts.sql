-- The size of each mart.
SELECT 'dim_assets' AS relation, count(*) AS row_count FROM dim_assets
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_transactions', count(*) FROM booked_trades
UNION ALL SELECT 'fact_asset_prices', count(*) FROM fact_asset_prices
UNION ALL SELECT 'fact_fx_rates', count(*) FROM fact_fx_rates
UNION ALL SELECT 'daily_snapshot', count(*) FROM daily_snapshot
