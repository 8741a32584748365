-- The key of each date in the ledger.
SELECT DISTINCT date, strftime(date, '%Y%m%d')::BIGINT AS date_id FROM stage_trades
