-- Purchases and sales per month against the mean daily value.
WITH worth AS (
    SELECT date_id // 100 AS month_id, avg(value_base) AS average_value FROM portfolio_value_over_time GROUP BY ALL
), traded AS (
    SELECT date_id // 100 AS month_id, count(*) AS deals, sum(cost_base) FILTER (amount > 0) AS bought,
           -sum(cost_base) FILTER (amount < 0) AS sold
    FROM trades_at_fx
    GROUP BY ALL
)
SELECT month_id, coalesce(deals, 0) AS trades, coalesce(bought, 0) AS bought_base, coalesce(sold, 0) AS sold_base,
       average_value, if(average_value > 0, least(bought_base, sold_base) / average_value, NULL) AS turnover
FROM worth LEFT JOIN traded USING (month_id)
