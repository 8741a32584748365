-- The snapshot over the raw tables as a load leaves them.
WITH raw_transactions AS (SELECT * FROM sink_append),
     raw_asset_prices AS (SELECT * FROM raw_asset_prices UNION ALL SELECT * FROM loaded_prices),
     raw_currency_exchange_price AS (SELECT * FROM raw_currency_exchange_price UNION ALL SELECT * FROM loaded_rates),
     raw_asset_metadatas AS (SELECT * FROM loaded_metadata),
     valuation_day AS (SELECT DATE '2026-01-31' AS as_of)
SELECT * FROM ({{daily_snapshot}})
