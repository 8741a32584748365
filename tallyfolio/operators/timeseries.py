"""Daily time series: forward-fill sparse observations without shuffling the expanded rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    struct,
    when,
)

_MAX_IN_FILTER_DAYS = 1000


def date_window(key: str = "ticker") -> WindowSpec:
    """Return a per-key window ordered by date. Aggregate to one row per key and day first to bound its size."""
    return Window.partitionBy(key).orderBy("date")


def cumulative_window(key: str = "ticker") -> WindowSpec:
    """Return a date-ordered window from each key's first row through the current row."""
    return date_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def days_in_force(key: str, end_date: date) -> Column:
    """Return the number of days until a key's next row, for ``explode_daily``. It is 0 for all but a day's last row.

    Each key's last row is effective through ``end_date``, and no row may be dated after that.
    Use it in the same select as any running aggregates so they all see same-day rows in the same order.
    """
    end_exclusive = date_add(lit(end_date), 1)
    return datediff(
        coalesce(lead("date").over(date_window(key)), end_exclusive), "date"
    ).alias("days_in_force")


def explode_daily(timeline: DataFrame) -> DataFrame:
    """Explode each row into ``days_in_force`` rows with consecutive dates starting at ``date``."""
    other_columns = [
        name for name in timeline.columns if name not in ("date", "days_in_force")
    ]
    exploded_df = timeline.filter("days_in_force > 0").selectExpr(
        "*", "explode(sequence(0, days_in_force - 1)) AS _day"
    )
    return exploded_df.selectExpr("date_add(date, _day) AS date", *other_columns)


def explode_daily_with_previous(
    timeline: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``explode_daily``, adding the previous day's ``columns`` as a ``day_before`` struct.

    The struct is null on a key's first day. The lag is computed before exploding, so the daily rows are never sorted.
    """
    state = struct(*columns)
    effective_df = timeline.filter("days_in_force > 0")
    daily_df = explode_daily(
        effective_df.withColumns(
            {"_since": col("date"), "_replaced": lag(state).over(date_window(key))}
        )
    )
    previous_state = when(col("date") > col("_since"), state).otherwise(
        col("_replaced")
    )
    return daily_df.withColumn("day_before", previous_state).drop("_since", "_replaced")


def forward_fill_daily(observations: DataFrame, key: str, end_date: date) -> DataFrame:
    """Forward-fill each key daily through ``end_date``. The input must have one row per key and ``date``."""
    return explode_daily(observations.select("*", days_in_force(key, end_date)))


def prune_to_matching_dates(history: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``history`` to the dates in ``df`` ahead of a join on ``date``.

    The dates become a literal IN predicate, which is pushed down to the Parquet scan if the column is stored as a date
    rather than parsed from text. If there are too many dates for this to help, ``history`` is returned unfiltered.
    """
    date_rows = df.select("date").distinct().take(_MAX_IN_FILTER_DAYS + 1)
    if len(date_rows) > _MAX_IN_FILTER_DAYS:
        return history
    date_literals = ", ".join(f"DATE '{row.date}'" for row in date_rows)
    return history.filter(f"date IN ({date_literals})" if date_rows else "false")
