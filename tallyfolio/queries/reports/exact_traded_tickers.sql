-- The true counts that approx_traded_tickers estimates.
WITH dated AS (
    SELECT date, ticker FROM stage_trades WHERE date BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
), days AS (
    SELECT unnest(generate_series(min(date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date FROM dated
)
SELECT days.date, count(ticker) AS trades, count(DISTINCT ticker) AS tickers
FROM days LEFT JOIN dated ON dated.date BETWEEN days.date - 29 AND days.date
GROUP BY days.date
