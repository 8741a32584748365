-- The totals as of each ticker's last trade day, marked to each calendar day's price and rate.
WITH totals AS (
    SELECT ticker, date_id, sum(daily_amount) OVER so_far AS units, sum(daily_cost) OVER so_far AS spent,
           sum(daily_cost_base) OVER so_far AS spent_base
    FROM daily_trade_flows
    WINDOW so_far AS (PARTITION BY ticker ORDER BY date_id)
)
SELECT date_id, ticker_id, ticker, asset_name, exchange_code, currency_code, asset_price, currency_rate,
       if(abs(units) > 1e-9, units, 0) AS cumulative_amount,
       ifnull(cumulative_amount * asset_price, 0) AS market_value,
       ifnull(market_value / nullif(currency_rate, 0), 0) AS market_value_base,
       ifnull(spent, 0) AS cumulative_cost,
       ifnull(spent_base, 0) AS cumulative_cost_base,
       ifnull(market_value * (spent_base / nullif(spent, 0)), 0) AS market_value_on_cost_currency
FROM fact_asset_prices
JOIN unambiguous_assets USING (ticker, ticker_id)
JOIN fact_fx_rates USING (date_id, currency_code)
ASOF LEFT JOIN totals USING (ticker, date_id)
