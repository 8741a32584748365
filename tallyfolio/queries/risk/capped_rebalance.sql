-- Capping any number of the largest holdings implies a factor for the rest; the right one is the greatest.
WITH held AS (
    SELECT ticker, sum(value_base) OVER () AS total, value_base / total AS current_weight, 3 / count(*) OVER () AS cap
    FROM asset_allocation
    WHERE value_base > 0
), factors AS (
    SELECT *, (1 - cap * (row_number() OVER rest - 1)) / sum(current_weight) OVER rest AS factor
    FROM held
    WINDOW rest AS (ORDER BY current_weight DESC, ticker ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT ticker, current_weight, least(cap, max(factor) OVER () * current_weight) AS target_weight,
       target_weight * total AS target_value
FROM factors
