-- The closing valuation with all pending trades, the newest prices and the newest rates.
WITH traded AS (
    SELECT ticker, sum(amount) AS amount FROM staged_inbox_trades GROUP BY ticker
), quoted AS (
    SELECT ticker, price FROM stream_latest_prices WHERE date >= DATE '2025-12-31'
), rated AS (
    SELECT currency_code, arg_max(rate, date) AS rate FROM stream_fx_daily_mean GROUP BY currency_code
), latest AS (
    SELECT ticker, cumulative_amount + coalesce(amount, 0) AS net, coalesce(price, asset_price) AS price,
           if(currency_code = 'EUR', 1, rate) AS currency_rate
    FROM closing_valuation
    LEFT JOIN traded USING (ticker) LEFT JOIN quoted USING (ticker) LEFT JOIN rated USING (currency_code)
)
SELECT ticker, if(abs(net) > 1e-9, net, 0) AS units, price, currency_rate,
       coalesce(units * price / nullif(currency_rate, 0), 0) AS value_base
FROM latest
