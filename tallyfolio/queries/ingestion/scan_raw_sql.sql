-- Positive positions by ticker and currency exactly as typed.
SELECT ticker, currency_code, count(*) AS trades, sum(amount) AS net_amount
FROM raw_transactions
WHERE ticker IS NOT NULL AND currency_code IS NOT NULL AND isfinite(amount)
GROUP BY ALL
HAVING net_amount > 1e-9
