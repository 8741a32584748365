-- The part of each lot that lies beyond all units sold.
WITH sold AS (
    SELECT ticker, sum(if(is_lot, 0, units)) AS units_sold FROM unit_ranges GROUP BY ticker
)
SELECT ticker, date_id, (DATE '2025-12-31' - date)::INTEGER AS age_days,
       least(units, last_unit - units_sold) AS units_left, money * units_left / units AS cost_basis_base,
       coalesce(units_left * asset_price / nullif(currency_rate, 0), 0) AS value_base
FROM unit_ranges
JOIN sold USING (ticker)
JOIN dim_date USING (date_id)
JOIN (SELECT ticker, asset_price, currency_rate FROM closing_valuation) USING (ticker)
WHERE is_lot AND units_left > 1e-9
