-- Rows of the asset dimension that differ in nothing but their id.
SELECT * EXCLUDE ticker_id, count(*) AS occurrences FROM dim_assets GROUP BY ALL HAVING occurrences > 1
