-- Each quote against the latest earlier one.
SELECT later.ticker, later.date, later.price, earlier.date AS previous_date, earlier.price AS previous_price,
       ln(later.price / earlier.price) AS log_return, abs(log_return) <= 0.5 AS plausible
FROM usable_quotes AS later
ASOF JOIN usable_quotes AS earlier ON later.ticker = earlier.ticker AND later.date > earlier.date
