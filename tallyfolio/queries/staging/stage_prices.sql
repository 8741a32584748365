-- Distinct readable prices.
SELECT DISTINCT *
FROM (
    SELECT try_cast(regexp_extract(left(dates, 10), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS date,
           upper(tickers) AS ticker,
           try_cast(regexp_extract(replace(price, ',', '.'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
               AS price
    FROM raw_asset_prices
)
WHERE date IS NOT NULL AND ticker IS NOT NULL AND isfinite(price)
