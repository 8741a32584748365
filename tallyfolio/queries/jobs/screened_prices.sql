-- Prices that are not negative.
SELECT * FROM stage_prices WHERE price >= 0
