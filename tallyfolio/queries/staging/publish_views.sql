-- The size of each staging relation.
SELECT 'stage_trades' AS relation, count(*) AS row_count FROM stage_trades
UNION ALL SELECT 'stage_prices', count(*) FROM stage_prices
UNION ALL SELECT 'stage_fx_rates', count(*) FROM stage_fx_rates
UNION ALL SELECT 'stage_metadata', count(*) FROM stage_metadata
