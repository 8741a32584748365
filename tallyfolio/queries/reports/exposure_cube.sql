-- The last day summed at four levels.
SELECT * REPLACE (coalesce(currency_code, '*') AS currency_code, coalesce(exchange_code, '*') AS exchange_code)
FROM (
    SELECT ['currency_exchange', 'currency', 'exchange', 'total'][grouping(currency_code, exchange_code) + 1] AS level,
           currency_code, exchange_code, count(*) AS assets, sum(market_value_base) AS value_base,
           value_base / nullif((SELECT sum(market_value_base) FROM closing_valuation), 0) AS weight,
           sum(asset_gain) AS asset_gain, sum(fx_gain) AS fx_gain
    FROM closing_valuation
    GROUP BY CUBE (currency_code, exchange_code)
)
WHERE assets > 0
