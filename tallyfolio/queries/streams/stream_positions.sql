-- Totals per ticker and currency.
SELECT ticker, currency_code, count(*) AS trades, if(abs(sum(amount)) > 1e-9, sum(amount), 0) AS net_amount,
       sum(trade_price * amount) AS net_cost, max(date) AS last_date
FROM stage_trades
GROUP BY ALL
