-- Fetched rates of held currencies.
SELECT * FROM fetched_rates WHERE upper(currency_code) IN (SELECT currency_code FROM active_currencies)
