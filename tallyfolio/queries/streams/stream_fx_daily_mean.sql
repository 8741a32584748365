-- Daily means over loaded and fetched rates together.
WITH raw_currency_exchange_price AS (SELECT * FROM all_raw_rates)
SELECT date, currency_code, count(*) AS quotes, avg(rate) AS rate FROM ({{intraday_rates}}) GROUP BY ALL
