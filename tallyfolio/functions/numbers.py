"""Numeric parsing, and arithmetic that handles nulls and floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tallyfolio.settings import UNIT_TOLERANCE

# A plain cast would also accept "NaN", "1d" and hexadecimal, so the format is validated first.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, decimal point, exponent and surrounding spaces; null if invalid.

    An exponent can overflow to infinity, so callers should check the result with ``is_finite``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0.0))


def total(number: Column | str, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are no non-null values."""
    number = col(number) if isinstance(number, str) else number
    return zero_if_null(F.sum(number if where is None else when(where, number)))


def zero_if_negligible(units: Column) -> Column:
    """Round a near-zero position to 0, removing floating-point error left by offsetting fractional trades."""
    return when(F.abs(units) <= UNIT_TOLERANCE, 0.0).otherwise(units)


def value_in_base(units: Column, price: Column, fx_rate: Column) -> Column:
    """Return the value of the units in the base currency, or 0 without a price or a usable exchange rate."""
    return zero_if_null(try_divide(units * price, fx_rate))
