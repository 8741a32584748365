"""Trading activity metrics, estimated with mergeable sketches to avoid shuffling the trade ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tallyfolio.functions.dates import explode_date_range, in_calendar, month_id
from tallyfolio.functions.sketches import distinct_sketch
from tallyfolio.operators.dimensions import calendar_bounds, build_date_spine
from tallyfolio.storage.scratch import materialize

# Limits a quantile's rank error to 1/2000 of the group's row count.
_QUANTILE_ACCURACY = 2000


def compute_trade_size_quantiles(
    converted_trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate trade size percentiles in the base currency, per currency and month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    size_quantiles = percentile_approx(
        F.abs("cost_base"), probabilities, _QUANTILE_ACCURACY
    )
    grouped = converted_trades.filter("cost_base IS NOT NULL").groupBy(
        "currency_code", month_id("date").alias("month_id")
    )
    summaries = grouped.agg(count("*").alias("trades"), size_quantiles.alias("sizes"))
    exploded = explode(map_from_arrays(lit(list(percentiles)), "sizes")).alias(
        "percentile", "size_base"
    )
    return summaries.select("*", exploded).select(
        "currency_code", "month_id", "percentile", "trades", "size_base"
    )


def compute_rolling_trade_activity(
    trades: DataFrame, as_of: date, window_days: int = 30
) -> DataFrame:
    """Return the exact trade count and approximate distinct ticker count over each day's trailing window."""
    by_date = trades.filter(in_calendar(as_of)).groupBy("date")
    daily = materialize(
        by_date.agg(
            count("*").alias("trades"), distinct_sketch("ticker").alias("sketch")
        )
    )
    window_end = explode_date_range(col("date"), date_add("date", window_days - 1))
    rolling = (
        daily.select(window_end.alias("date"), "trades", "sketch")
        .groupBy("date")
        .agg(
            F.sum("trades").alias("trades"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tickers"),
        )
    )
    return (
        build_date_spine(calendar_bounds([daily], as_of))
        .join(rolling, "date", "left")
        .fillna(0)
    )
