-- The snapshot that a build stores.
SELECT * FROM daily_snapshot
