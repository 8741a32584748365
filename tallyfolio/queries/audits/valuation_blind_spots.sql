-- Held days without a price or rate, and trades without a rate, per ticker.
WITH days AS (
    SELECT ticker, date, cumulative_amount <> 0 AS held, held AND asset_price IS NULL AS no_price,
           held AND coalesce(currency_rate, 0) = 0 AS no_rate
    FROM daily_valuation JOIN dim_date USING (date_id)
), unconverted AS (
    SELECT ticker, count(*) AS trades FROM trades_at_fx WHERE cost_base IS NULL GROUP BY ticker
)
SELECT ticker, count(*) FILTER (held) AS held_days, count(*) FILTER (no_price) AS days_without_price,
       count(*) FILTER (no_rate) AS days_without_rate, max(date) FILTER (no_price OR no_rate) AS last_blind_date,
       coalesce(max(trades), 0) AS trades_without_rate
FROM days LEFT JOIN unconverted USING (ticker)
GROUP BY ticker
HAVING days_without_price > 0 OR days_without_rate > 0 OR trades_without_rate > 0
