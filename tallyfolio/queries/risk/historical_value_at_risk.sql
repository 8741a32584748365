-- Every holding revalued in every scenario, summed, and the worst sums picked out.
WITH scenarios AS (
    SELECT ticker, currency_code, value_base,
           unnest((SELECT list(DISTINCT date) FROM daily_returns WHERE year(date) = 2025)) AS date
    FROM asset_allocation
), rates AS (
    SELECT currency_code, date, currency_rate FROM fact_fx_rates JOIN dim_date USING (date_id) WHERE currency_rate > 0
), losses AS (
    SELECT currency_code, date,
           sum(value_base * (1 - coalesce(eve_rate / currency_rate, 1) * exp(if(plausible, log_return, 0)))) AS loss
    FROM scenarios
    LEFT JOIN daily_returns USING (ticker, date)
    LEFT JOIN rates USING (currency_code, date)
    LEFT JOIN (SELECT currency_code, date + 1 AS date, currency_rate AS eve_rate FROM rates) USING (currency_code, date)
    GROUP BY GROUPING SETS ((currency_code, date), (date))
), ordered AS (
    SELECT currency_code, list(loss ORDER BY loss DESC) AS worst_first, unnest([95, 99]) AS level
    FROM losses
    GROUP BY currency_code
)
SELECT coalesce(currency_code, '*') AS currency_code, level, tail[-1] AS value_at_risk,
       list_avg(tail) AS expected_shortfall
FROM (SELECT *, worst_first[:(len(worst_first) * (100 - level) + 99) // 100] AS tail FROM ordered)
