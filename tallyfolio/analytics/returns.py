"""Returns between a ticker's consecutive quotes, and the risk metrics derived from them.

``quotes`` has one positive price per ticker and date. Days without a quote are not filled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    expr,
    lag,
    ln,
    row_number,
    stddev_samp,
)

from tallyfolio.operators.timeseries import date_window, cumulative_window
from tallyfolio.settings import TRADING_DAYS_PER_YEAR

# Absolute log returns above this threshold are treated as data errors.
MAX_PLAUSIBLE_RETURN = 0.5


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute the ``log_return`` since the previous quote, regardless of date gaps, and a ``plausible`` flag."""
    lagged = quotes.select(
        "ticker",
        "date",
        "price",
        lag("date").over(date_window()).alias("previous_date"),
        lag("price").over(date_window()).alias("previous_price"),
    )
    log_return = ln(col("price") / col("previous_price"))
    return lagged.dropna(subset="previous_price").withColumns(
        {
            "log_return": log_return,
            "plausible": F.abs(log_return) <= MAX_PLAUSIBLE_RETURN,
        }
    )


def compute_plausible_returns(quotes: DataFrame) -> DataFrame:
    """Compute daily returns with outliers removed, for use in risk metrics."""
    return daily_returns(quotes).filter("plausible").drop("plausible")


def compute_rolling_volatility(returns: DataFrame, window: int = 20) -> DataFrame:
    """Compute each ticker's annualised volatility over a rolling ``window`` of returns, omitting partial windows."""
    rolling = returns.select(
        "ticker",
        "date",
        _annualise_volatility(
            stddev_samp("log_return").over(date_window().rowsBetween(1 - window, 0))
        ).alias("volatility"),
        row_number().over(date_window()).alias("place"),
    )
    return rolling.filter(col("place") >= window).drop("place")


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown with its peak, trough and recovery dates."""
    with_peak = quotes.withColumn("peak", F.max("price").over(cumulative_window()))
    drawdown = expr(
        "struct(1 - price / peak AS depth, -unix_date(date) AS earliness, date, peak)"
    )
    unbounded_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def first_date(condition: str) -> Column:
        return expr(f"min(date) FILTER (WHERE worst.depth > 0 AND {condition})")

    return (
        with_peak.withColumn("worst", F.max(drawdown).over(unbounded_window))
        .groupBy("ticker")
        .agg(
            F.max("worst.depth").alias("max_drawdown"),
            first_date("price = worst.peak").alias("peak_date"),
            first_date("date = worst.date").alias("trough_date"),
            first_date("date > worst.date AND price >= worst.peak").alias(
                "recovery_date"
            ),
        )
    )


def market_beta(returns: DataFrame, min_observations: int = 60) -> DataFrame:
    """Return each ticker's volatility, and its beta and correlation against the mean return of all tickers."""
    market_returns = returns.groupBy("date").agg(
        avg("log_return").alias("market_return")
    )
    # Safe to broadcast: there is one row per calendar day, regardless of the number of tickers.
    moments = (
        returns.join(broadcast(market_returns), "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            covar_samp("log_return", "market_return").alias("covariance"),
            stddev_samp("log_return").alias("spread"),
            stddev_samp("market_return").alias("market_spread"),
            (varies("log_return") & varies("market_return")).alias("both_vary"),
        )
    )
    return moments.filter(
        col("both_vary") & (col("observations") >= min_observations)
    ).select(
        "ticker",
        "observations",
        expr("try_divide(covariance, market_spread * market_spread) AS beta"),
        expr("try_divide(covariance, spread * market_spread) AS correlation"),
        _annualise_volatility(col("spread")).alias("volatility"),
    )


def varies(column: str) -> Column:
    """Check whether a column is non-constant within a group. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def _annualise_volatility(daily_stddev: Column) -> Column:
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
