"""Impute a missing close from the returns of the other tickers since the ticker's previous close."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    lit,
    rint,
    try_divide,
    when,
)

from tallyfolio.functions.numbers import zero_if_null
from tallyfolio.operators.dimensions import calendar_bounds, build_date_spine
from tallyfolio.storage.scratch import materialize

# A return spanning more than a long weekend is a poor estimate of the daily return on its end date.
_MAX_GAP_DAYS = 4
# Returns are summed as integer multiples of this, so a ticker's own return can be subtracted without rounding error.
_TICK = 1e-9
# Betas are shrunk towards a prior of 1, weighted like about ten days of 1% market moves.
_PRIOR_WEIGHT = 10 * 0.01**2


def with_market_return(returns: DataFrame, as_of: date) -> DataFrame:
    """Add ``market_move``: the mean log return of the other tickers from ``previous_date`` to ``date``."""
    within_max_gap = datediff("date", "previous_date") <= _MAX_GAP_DAYS
    quantised = returns.withColumn(
        "ticks", when(within_max_gap, rint(col("log_return") / _TICK).cast("long"))
    )
    daily_totals = materialize(
        quantised.groupBy("date").agg(
            F.sum("ticks").alias("all_ticks"), count("ticks").alias("voters")
        )
    )

    # These DataFrames have one row per calendar day, which bounds the unpartitioned window and the broadcasts.
    mean_return = zero_if_null(try_divide(col("all_ticks") * _TICK, "voters"))
    calendar = build_date_spine(calendar_bounds([daily_totals], as_of)).join(
        daily_totals, "date", "left"
    )
    preceding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    market = calendar.withColumn(
        "opening_level", zero_if_null(F.sum(mean_return).over(preceding_window))
    )
    starting_levels = market.selectExpr(
        "date_sub(date, 1) AS previous_date", "opening_level AS starting_level"
    )

    gap_return = col("opening_level") - zero_if_null("starting_level")
    leave_one_out_return = (
        expr(
            "try_divide(all_ticks - coalesce(ticks, 0), voters - int(ticks IS NOT NULL))"
        )
        * _TICK
    )
    joined = quantised.join(broadcast(market), "date").join(
        broadcast(starting_levels), "previous_date", "left"
    )
    return joined.select(
        *returns.columns,
        (gap_return + zero_if_null(leave_one_out_return)).alias("market_move")
    )


def train(returns: DataFrame, before: date) -> DataFrame:
    """Fit each ticker's market ``beta`` by ridge regression on its returns before the given date."""
    numerator = F.sum(col("log_return") * col("market_move")) + _PRIOR_WEIGHT
    denominator = F.sum(col("market_move") * col("market_move")) + _PRIOR_WEIGHT
    return (
        returns.filter(col("date") < before)
        .groupBy("ticker")
        .agg(F.round(numerator / denominator, 6).alias("beta"))
    )


def estimate(returns: DataFrame, betas: DataFrame, since: date) -> DataFrame:
    """Compute an ``estimate`` of each price on or after ``since``, as if that price were missing."""
    with_betas = returns.filter(col("date") >= since).join(betas, "ticker", "left")
    predicted = col("previous_price") * exp(
        coalesce("beta", lit(1.0)) * col("market_move")
    )
    return with_betas.select(
        "ticker", "date", "previous_price", "price", predicted.alias("estimate")
    )
