-- Tickers with a negative final position.
SELECT ticker, sum(amount) AS net_amount FROM stage_trades GROUP BY ticker HAVING net_amount < -1e-9
