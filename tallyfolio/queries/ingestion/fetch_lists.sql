-- The codes to request, by kind of request.
SELECT 'metadata' AS list_name, ticker AS code FROM all_tickers
UNION ALL SELECT 'prices', ticker FROM active_tickers
UNION ALL SELECT 'rates', currency_code FROM active_currencies
