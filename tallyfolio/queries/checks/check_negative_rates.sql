-- Daily mean rates below zero.
SELECT * FROM stage_fx_rates WHERE rate < 0
