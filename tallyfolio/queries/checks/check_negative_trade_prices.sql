-- Staged trades priced below zero.
SELECT * FROM stage_trades WHERE trade_price < 0
