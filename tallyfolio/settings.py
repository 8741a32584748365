"""Constants shared across the library."""

from datetime import date

# Exchange rates are quoted as units of a currency per one unit of the base currency.
BASE_CURRENCY = "EUR"

# The calendar is limited to this century. Anything grouped by day therefore has at most 36,525 rows,
# which bounds the size of the per-ticker windows and the per-day tables in this library.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2099, 12, 31)

# Positions this close to zero count as closed, to allow for floating-point error (e.g. 0.1 + 0.2 - 0.3).
UNIT_TOLERANCE = 1e-9

TRADING_DAYS_PER_YEAR = 252
