-- Readable exchange rates, repeats included.
SELECT *
FROM (
    SELECT try_cast(regexp_extract(dates, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS date,
           upper(currency_code) AS currency_code, rate
    FROM raw_currency_exchange_price
)
WHERE date IS NOT NULL AND currency_code IS NOT NULL AND isfinite(rate)
