-- Every staged trade at the last rate on or before its date.
SELECT trade.*, if(trade.currency_code = 'EUR', trade.date, quote.date) AS rate_date,
       if(trade.currency_code = 'EUR', 1, rate) AS currency_rate,
       trade_price * amount / nullif(currency_rate, 0) AS cost_base
FROM stage_trades AS trade
ASOF LEFT JOIN stage_fx_rates AS quote ON trade.currency_code = quote.currency_code AND trade.date >= quote.date
