-- The weights of each day's positive holdings, summarised.
SELECT date_id, count(*) AS holdings, first(ticker ORDER BY market_value_base DESC, ticker) AS largest_ticker,
       max(weight) AS largest_weight, list_sum(max(weight, 10)) AS top10_weight, sum(weight * weight) AS herfindahl
FROM (
    SELECT *, market_value_base / sum(market_value_base) OVER (PARTITION BY date_id) AS weight
    FROM daily_snapshot
    WHERE market_value_base > 0
)
GROUP BY date_id
