"""Asset and calendar dimension tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    element_at,
    get,
    greatest,
    lit,
    month,
    weekday,
    year,
)

from tallyfolio.functions.dates import date_id, explode_date_range
from tallyfolio.functions.frames import filter_unique_keys, union_all
from tallyfolio.functions.keys import ticker_id
from tallyfolio.settings import CALENDAR_START

# English month and weekday names. date_format would cast to a timestamp in the session time zone.
_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def get_traded_pairs(trades: DataFrame) -> DataFrame:
    """Return the distinct (ticker, currency) pairs traded on any date."""
    return trades.select("ticker", "currency_code").distinct()


def build_asset_dimension(pairs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build one row per traded ticker, currency and metadata record. Tickers without metadata are dropped."""
    assets = pairs.join(metadata, "ticker")
    return assets.select(
        ticker_id().alias("ticker_id"),
        "ticker",
        "asset_name",
        "exchange_code",
        "currency_code",
    )


def get_unambiguous_assets(pairs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the tickers that can be valued: those with exactly one currency and one metadata record.

    ``pairs`` has one row per ticker and currency; its other columns are preserved.
    """
    return filter_unique_keys(pairs, "ticker").join(
        filter_unique_keys(metadata, "ticker"), "ticker"
    )


def calendar_bounds(dfs: Iterable[DataFrame], as_of: date) -> DataFrame:
    """Return one row with the calendar's ``first_day`` and ``last_day``, or no rows if the calendar is empty.

    The calendar starts on the earliest date in any of the DataFrames, but not before ``CALENDAR_START``.
    """
    earliest = union_all(df.select("date") for df in dfs).agg(
        F.min("date").alias("date")
    )
    first_day = greatest("date", lit(CALENDAR_START)).alias("first_day")
    bounds = earliest.filter("date IS NOT NULL").select(
        first_day, lit(as_of).alias("last_day")
    )
    return bounds.filter("first_day <= last_day")


def build_date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one row per ``date`` within the bounds, including weekends."""
    return bounds.select(
        explode_date_range(col("first_day"), col("last_day")).alias("date")
    )


def build_date_dimension(date_spine: DataFrame) -> DataFrame:
    """Derive the key, date parts and English month and weekday names for each date."""
    return date_spine.select(
        date_id("date").alias("date_id"),
        "date",
        year("date").cast("long").alias("date_year"),
        month("date").cast("long").alias("date_month"),
        element_at(lit(_MONTHS), month("date")).alias("date_month_name"),
        dayofmonth("date").cast("long").alias("date_day"),
        get(lit(_WEEKDAYS), weekday("date")).alias("date_weekday"),
    )
