-- Every traded ticker.
SELECT DISTINCT ticker FROM stage_trades
