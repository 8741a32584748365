-- Correlations among the fifty largest holdings over their common days.
WITH largest AS (
    SELECT ticker FROM asset_allocation WHERE value_base > 0 ORDER BY value_base DESC, ticker LIMIT 50
), moves AS (
    SELECT * FROM daily_returns SEMI JOIN largest USING (ticker) WHERE plausible
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
       if(count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1,
          corr(a.log_return, b.log_return), NULL) AS correlation
FROM moves AS a JOIN moves AS b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING common_days >= 60
