-- Each disposal against the lots whose ranges overlap its own.
WITH matches AS (
    SELECT sale.*, lot.money / lot.units AS unit_cost,
           if(lot.is_lot, least(sale.last_unit, lot.last_unit) - greatest(sale.first_unit, lot.first_unit), 0) AS shared
    FROM unit_ranges AS sale
    LEFT JOIN unit_ranges AS lot
        ON lot.is_lot AND lot.ticker = sale.ticker AND lot.first_unit < sale.last_unit AND sale.first_unit < lot.last_unit
    WHERE NOT sale.is_lot
)
SELECT ticker, date_id, units AS units_sold, sum(shared) AS units_matched,
       -money * units_matched / units AS proceeds_base, coalesce(sum(shared * unit_cost), 0) AS cost_basis_base,
       proceeds_base - cost_basis_base AS gain_base
FROM matches
GROUP BY ticker, date_id, units, money
