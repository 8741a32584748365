-- Tickers with a positive position.
SELECT ticker FROM stage_trades GROUP BY ticker HAVING sum(amount) > 1e-9
