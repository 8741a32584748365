-- Repeated values in unique columns. Trade ids are left out, since SQL cannot state them.
SELECT relation, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'raw_asset_metadatas' AS relation, 'tickers' AS column_name, tickers AS value FROM raw_asset_metadatas
    UNION ALL SELECT 'raw_asset_metadatas', 'asset_name', asset_name FROM raw_asset_metadatas
    UNION ALL SELECT 'stage_metadata', 'ticker', ticker FROM stage_metadata
    UNION ALL SELECT 'stage_metadata', 'asset_name', asset_name FROM stage_metadata
    UNION ALL SELECT 'dim_assets', 'ticker_id', ticker FROM dim_assets
    UNION ALL SELECT 'dim_date', 'date_id', date_id::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_date', 'date', date::VARCHAR FROM dim_date
    UNION ALL SELECT 'fact_asset_prices', 'asset_price_id', asset_price_id FROM fact_asset_prices
    UNION ALL SELECT 'fact_fx_rates', 'currency_rate_id', currency_rate_id FROM fact_fx_rates
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
