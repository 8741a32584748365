-- The failures of each declared check. Checks are listed with 0 so that those that pass appear too.
SELECT relation, check_name, column_name, sum(found)::BIGINT AS failures, failures = 0 AS passed
FROM (
    SELECT relation, 'not_null' AS check_name, column_name, null_rows AS found FROM check_not_null
    UNION ALL SELECT relation, 'unique', column_name, 1 FROM check_unique
    UNION ALL SELECT relation, 'relationships', column_name, orphan_rows FROM check_relationships
    UNION ALL SELECT relation, 'not_negative', column_name, 1 FROM check_negative_values
    UNION ALL SELECT 'stage_trades', 'not_oversold', 'amount', count(*) FROM check_oversold
    UNION ALL SELECT 'fact_transactions', 'not_future', 'date_id', count(*) FROM check_future_trades
    UNION ALL SELECT 'dim_assets', 'unique_combination', '*', count(*) FROM check_composite_unique
    UNION ALL SELECT *, 0 FROM (VALUES
        ('raw_asset_metadatas', 'unique', 'tickers'), ('raw_asset_metadatas', 'unique', 'asset_name'),
        ('stage_metadata', 'unique', 'ticker'), ('stage_metadata', 'unique', 'asset_name'),
        ('dim_assets', 'unique', 'ticker_id'), ('dim_date', 'unique', 'date_id'), ('dim_date', 'unique', 'date'),
        ('fact_transactions', 'unique', 'transaction_id'), ('fact_asset_prices', 'unique', 'asset_price_id'),
        ('fact_fx_rates', 'unique', 'currency_rate_id'),
        ('fact_transactions', 'relationships', 'date_id'), ('fact_transactions', 'relationships', 'ticker_id'),
        ('fact_asset_prices', 'relationships', 'date_id'), ('fact_asset_prices', 'relationships', 'ticker_id'),
        ('fact_fx_rates', 'relationships', 'date_id'), ('fact_fx_rates', 'relationships', 'currency_code'),
        ('stage_prices', 'not_negative', 'price'), ('stage_fx_rates', 'not_negative', 'rate'),
        ('stage_trades', 'not_negative', 'trade_price')
    )
)
GROUP BY relation, check_name, column_name
