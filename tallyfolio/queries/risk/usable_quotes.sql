-- Daily closes that are positive.
SELECT * FROM daily_closes WHERE price > 0
