-- Rates that are positive.
SELECT * FROM stage_fx_rates WHERE rate > 0
