-- Both valuations side by side, with the values after updating the units and after updating the price too.
WITH paired AS (
    SELECT date_id, was.market_value_base AS before, now.market_value_base AS after,
           ifnull(now.cumulative_amount * was.asset_price / nullif(was.currency_rate, 0), 0) AS with_units,
           ifnull(now.cumulative_amount * now.asset_price / nullif(was.currency_rate, 0), 0) AS with_price,
           before IS NOT NULL AND after IS NOT NULL AS is_matched
    FROM daily_valuation was FULL JOIN restated_valuation now USING (date_id, ticker)
)
SELECT date_id, count(*) FILTER (before IS NULL) AS tickers_added, count(*) FILTER (after IS NULL) AS tickers_dropped,
       ifnull(sum(before), 0) AS value_before,
       ifnull(sum(ifnull(after, -before)) FILTER (NOT is_matched), 0) AS coverage_effect,
       ifnull(sum(with_units - before) FILTER (is_matched), 0) AS trade_effect,
       ifnull(sum(with_price - with_units) FILTER (is_matched), 0) AS price_effect,
       ifnull(sum(after - with_price) FILTER (is_matched), 0) AS rate_effect,
       ifnull(sum(after), 0) AS value_after
FROM paired
GROUP BY date_id
