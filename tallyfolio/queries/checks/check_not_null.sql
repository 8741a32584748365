-- Rows and nulls per required column.
WITH trade_facts AS (SELECT row_number() OVER () AS transaction_id, * FROM booked_trades),
filled AS (
    SELECT 'raw_transactions' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'raw_asset_prices' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_asset_prices
    UNION ALL BY NAME
    SELECT 'raw_currency_exchange_price' AS relation, count(*) AS total_rows, count(COLUMNS(*))
    FROM raw_currency_exchange_price
    UNION ALL BY NAME
    SELECT 'raw_asset_metadatas' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_asset_metadatas
    UNION ALL BY NAME
    SELECT 'stage_trades' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM stage_trades
    UNION ALL BY NAME
    SELECT 'stage_prices' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM stage_prices
    UNION ALL BY NAME
    SELECT 'stage_fx_rates' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM stage_fx_rates
    UNION ALL BY NAME
    SELECT 'stage_metadata' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM stage_metadata
    UNION ALL BY NAME
    SELECT 'dim_assets' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_assets
    UNION ALL BY NAME
    SELECT 'dim_date' AS relation, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_transactions' AS relation, count(*) AS total_rows, count(COLUMNS(* EXCLUDE ticker)) FROM trade_facts
    UNION ALL BY NAME
    SELECT 'fact_asset_prices' AS relation, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (ticker, asset_price)))
    FROM fact_asset_prices
    UNION ALL BY NAME
    SELECT 'fact_fx_rates' AS relation, count(*) AS total_rows, count(COLUMNS(* EXCLUDE currency_rate))
    FROM fact_fx_rates
    UNION ALL BY NAME
    SELECT 'daily_snapshot' AS relation, count(*) AS total_rows, count(COLUMNS(* EXCLUDE ticker)) FROM daily_snapshot
)
SELECT relation, column_name, total_rows, total_rows - filled_rows AS null_rows
FROM filled UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (relation, total_rows))))
