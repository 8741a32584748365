-- A full rebuild with the inbox's trades added and no other change to the raw tables.
WITH raw_transactions AS (SELECT * FROM sink_append),
     valuation_day AS (SELECT DATE '2026-01-31' AS as_of)
SELECT * FROM ({{daily_snapshot}})
