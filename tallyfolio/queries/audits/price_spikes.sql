-- Quotes far from the median of up to twenty earlier ones.
SELECT ticker, date, price, median(price) OVER earlier AS median_price, price / median_price AS ratio
FROM usable_quotes
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND (ratio > 1.5 OR ratio < 0.5)
