-- All three kinds of negative value in one list.
SELECT 'stage_prices' AS relation, 'price' AS column_name, date, ticker AS code, price AS value
FROM check_negative_prices
UNION ALL SELECT 'stage_fx_rates', 'rate', date, currency_code, rate FROM check_negative_rates
UNION ALL SELECT 'stage_trades', 'trade_price', date, ticker, trade_price FROM check_negative_trade_prices
