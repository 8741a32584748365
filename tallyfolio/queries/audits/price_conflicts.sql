-- Days with several staged prices.
SELECT date, ticker, count(*) AS prices, min(price) AS low_price, max(price) AS high_price
FROM stage_prices
GROUP BY ALL
HAVING prices > 1
