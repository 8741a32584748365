-- Each day's valuation against that of the day before.
WITH days AS (
    SELECT date, date_id, ticker, currency_code, cumulative_amount AS units, asset_price AS price,
           nullif(currency_rate, 0) AS rate, market_value_base - cumulative_cost_base AS gain
    FROM daily_valuation JOIN dim_date USING (date_id)
), effects AS (
    SELECT today.date_id, today.currency_code, today.gain - eve.gain AS change,
           eve.units * (today.price - eve.price) / eve.rate AS of_price,
           eve.units * today.price * (1 / today.rate - 1 / eve.rate) AS of_rate
    FROM days AS today JOIN days AS eve ON eve.ticker = today.ticker AND eve.date = today.date - 1
)
SELECT date_id, currency_code, coalesce(sum(of_price) FILTER (of_rate IS NOT NULL), 0) AS price_effect,
       coalesce(sum(of_rate) FILTER (of_price IS NOT NULL), 0) AS fx_effect, sum(change) AS gain_change
FROM effects
GROUP BY ALL
