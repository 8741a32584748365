-- The rows of a full rebuild that are new, or that an added trade precedes.
WITH touched AS (
    SELECT ticker, strftime(min(date), '%Y%m%d')::BIGINT AS since
    FROM staged_inbox_trades
    WHERE date >= DATE '2000-01-01'
    GROUP BY ticker
)
SELECT rebuilt.*, if(stored.ticker_id IS NULL, 'inserted', 'restated') AS action
FROM snapshot_with_inbox AS rebuilt
LEFT JOIN daily_snapshot AS stored USING (date_id, ticker)
LEFT JOIN touched USING (ticker)
WHERE stored.ticker_id IS NULL OR date_id >= since
