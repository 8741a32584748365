-- Every raw trade under the first outcome that applies to it.
WITH trades AS (
    SELECT * REPLACE (upper(ticker) AS ticker, upper(currency_code) AS currency_code) FROM dated_trades
)
SELECT coalesce(ticker, '') AS ticker,
       CASE
           WHEN trade_date IS NULL OR ticker IS NULL OR trade_price IS NULL OR currency_code IS NULL OR amount IS NULL
               THEN 'null_field'
           WHEN date IS NULL THEN 'bad_date'
           WHEN NOT (isfinite(trade_price) AND isfinite(amount)) THEN 'bad_number'
           WHEN asset_rows IS NULL THEN 'no_metadata'
           WHEN asset_rows > 1 THEN 'ambiguous_asset'
           WHEN date_id IS NULL THEN 'outside_calendar'
           WHEN coalesce(currency_rate, 0) = 0 THEN 'no_rate'
           ELSE 'valued'
       END AS outcome,
       count(*) AS trades,
       coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS gross_amount
FROM trades
LEFT JOIN (SELECT ticker, count(*) AS asset_rows FROM dim_assets GROUP BY ticker) USING (ticker)
LEFT JOIN dim_date USING (date)
LEFT JOIN fact_fx_rates USING (date_id, currency_code)
GROUP BY 1, 2
