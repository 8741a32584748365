-- The loaded rates followed by every fetched one.
SELECT * FROM raw_currency_exchange_price UNION ALL SELECT dates, currency_code, rate FROM fetched_rates
