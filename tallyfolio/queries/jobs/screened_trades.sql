-- Sound trades of tickers that are described, have one currency and are not oversold.
WITH sound AS (
    SELECT * FROM stage_trades WHERE trade_price >= 0 AND date BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
)
SELECT *
FROM sound SEMI JOIN screened_metadata USING (ticker)
WHERE ticker IN (
    SELECT ticker FROM sound GROUP BY ticker HAVING count(DISTINCT currency_code) = 1 AND sum(amount) >= -1e-9
)
