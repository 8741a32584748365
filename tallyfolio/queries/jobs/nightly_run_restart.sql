-- The size of every relation after one unbroken nightly run.
WITH raw_transactions AS (SELECT * FROM sink_append),
     raw_asset_prices AS (SELECT * FROM raw_asset_prices UNION ALL SELECT * FROM loaded_prices),
     raw_currency_exchange_price AS (SELECT * FROM raw_currency_exchange_price UNION ALL SELECT * FROM loaded_rates),
     raw_asset_metadatas AS (SELECT * FROM loaded_metadata),
     valuation_day AS (SELECT DATE '2026-01-31' AS as_of)
SELECT 'raw_transactions' AS relation, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'raw_asset_prices', count(*) FROM raw_asset_prices
UNION ALL SELECT 'raw_currency_exchange_price', count(*) FROM raw_currency_exchange_price
UNION ALL SELECT 'raw_asset_metadatas', count(*) FROM raw_asset_metadatas
UNION ALL SELECT * FROM ({{publish_views}})
UNION ALL SELECT * FROM ({{publish_marts}})
