-- Staged trades that occur more than once.
SELECT *, count(*) AS copies, (copies - 1) * trade_price * amount AS excess_cost
FROM stage_trades
GROUP BY date, ticker, trade_price, currency_code, amount
HAVING copies > 1
