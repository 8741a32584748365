-- Foreign currencies in which some ticker has a positive position.
SELECT DISTINCT currency_code
FROM stage_trades
WHERE currency_code <> 'EUR'
GROUP BY ticker, currency_code
HAVING sum(amount) > 1e-9
