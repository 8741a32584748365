-- Keys in the facts that their dimension lacks.
SELECT relation, column_name, value, count(*) AS orphan_rows
FROM (
    SELECT 'fact_transactions' AS relation, 'date_id' AS column_name, date_id::VARCHAR AS value
    FROM booked_trades ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_asset_prices', 'date_id', date_id::VARCHAR
    FROM fact_asset_prices ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_fx_rates', 'date_id', date_id::VARCHAR
    FROM fact_fx_rates ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_transactions', 'ticker_id', ticker_id::VARCHAR
    FROM booked_trades ANTI JOIN dim_assets USING (ticker_id)
    UNION ALL SELECT 'fact_asset_prices', 'ticker_id', ticker_id::VARCHAR
    FROM fact_asset_prices ANTI JOIN dim_assets USING (ticker_id)
    UNION ALL SELECT 'fact_fx_rates', 'currency_code', currency_code
    FROM fact_fx_rates ANTI JOIN dim_assets USING (currency_code)
)
GROUP BY ALL
