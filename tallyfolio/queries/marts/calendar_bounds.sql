-- From the earliest staged date, but no earlier than 2000, through the valuation day.
SELECT greatest(min(date), DATE '2000-01-01') AS first_day, (SELECT as_of FROM valuation_day) AS last_day
FROM (SELECT date FROM stage_trades UNION ALL SELECT date FROM stage_prices UNION ALL SELECT date FROM stage_fx_rates)
HAVING count(*) > 0 AND first_day <= (SELECT as_of FROM valuation_day)
