-- The mean rate per day and currency.
SELECT date, currency_code, avg(rate) AS rate FROM intraday_rates GROUP BY ALL
