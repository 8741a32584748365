-- Staged prices below zero.
SELECT * FROM stage_prices WHERE price < 0
