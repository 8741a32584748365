-- The snapshot over the staged rows that pass screening.
WITH stage_trades AS (SELECT * FROM screened_trades),
     stage_prices AS (SELECT * FROM screened_prices),
     stage_fx_rates AS (SELECT * FROM screened_rates),
     stage_metadata AS (SELECT * FROM screened_metadata)
SELECT * FROM ({{daily_snapshot}})
