"""Date parsing, calendar keys and date range helpers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayofmonth,
    explode,
    floor,
    least,
    lit,
    month,
    replace,
    sequence,
    substring,
    unix_date,
    weekday,
    when,
    year,
)

from tallyfolio.settings import CALENDAR_END, CALENDAR_START

# A plain cast would also accept "2025" and "2025-03", so the format is validated first.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DATE_LENGTH = 10


def parse_date(text: Column) -> Column:
    """Parse the entire string as a year-month-day date, returning null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a timestamp string. The time and time zone are dropped without conversion."""
    return parse_date(substring(text, 1, _DATE_LENGTH))


def parse_manual_date(text: Column) -> Column:
    """Parse a manually entered date like ``parse_date_prefix``, also accepting dots as separators."""
    return parse_date_prefix(replace(text, lit("."), lit("-")))


def month_id(date_col: Column | str) -> Column:
    """Return the month of a date as a yyyymm integer."""
    return (year(date_col) * 100 + month(date_col)).cast("long")


def date_id(date_col: Column | str) -> Column:
    """Return a date as a yyyymmdd integer, the key of the date dimension."""
    return month_id(date_col) * 100 + dayofmonth(date_col)


def in_calendar(as_of: date, column: str = "date") -> Column:
    """Check whether a date is between the start of the calendar and ``as_of``, inclusive."""
    if as_of > CALENDAR_END:
        raise ValueError(
            f"as_of {as_of} lies after the end of the calendar, {CALENDAR_END}"
        )
    return col(column).between(CALENDAR_START, as_of)


def in_trailing_year(as_of: date, column: str = "date") -> Column:
    """Check whether a date is in the trailing twelve months ending on ``as_of``."""
    return (col(column) > add_months(lit(as_of), -12)) & (col(column) <= as_of)


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` through ``end_date``, or no rows if the range is empty."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def count_weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (
        _count_weekdays_before(end_date)
        - _count_weekdays_before(date_add(start_date, 1))
    ).cast("int")


def _count_weekdays_before(date_col: Column) -> Column:
    """Count the weekdays before a date, starting from an arbitrary but fixed Monday."""
    weeks = floor((unix_date(date_col) - weekday(date_col)) / 7)
    return weeks * 5 + least(weekday(date_col), lit(5))
