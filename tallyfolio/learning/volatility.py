"""Forecast each ticker's volatility one month ahead.

Volatility clusters but reverts to a ticker's long-run mean. A single regression, pooled over all tickers, estimates
how much of the previous month's and previous quarter's deviation from that mean persists into the next month.
"""

from dataclasses import astuple, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lag,
    last_day,
    lit,
    ln,
    stddev_samp,
    trunc,
)

from tallyfolio.analytics.returns import varies
from tallyfolio.functions.dates import month_id
from tallyfolio.functions.numbers import total

# Ridge penalty that shrinks the weights toward their defaults, equivalent to about ten typical months of data.
_SHRINKAGE = 1.0
# The last digits of the weights depend on floating-point summation order, so round them for reproducibility.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class VolatilityModel:
    """Log-scale regression weights. The defaults are the prior for every fit and assume half the deviation persists."""

    intercept: float = 0.0
    month_weight: float = 0.5
    quarter_weight: float = 0.0


def build_monthly_features(returns: DataFrame, min_returns: int = 15) -> DataFrame:
    """Compute ``actual`` volatility and lagged features per ticker for each valid month that follows a valid month."""
    monthly_volatility = returns.groupBy(
        "ticker", trunc("date", "month").alias("month")
    ).agg(
        stddev_samp("log_return").alias("actual"),
        ((count("*") >= min_returns) & varies("log_return")).alias("measured"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    previous_volatility = lag("actual").over(ticker_window)
    long_run_mean = avg(ln("actual")).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = monthly_volatility.filter("measured").withColumns(
        {
            "previous_month": lag("month").over(ticker_window),
            "previous": previous_volatility,
            "usual": long_run_mean,
            "month_excess": ln(previous_volatility) - long_run_mean,
            "quarter_excess": avg(ln("actual")).over(ticker_window.rowsBetween(-3, -1))
            - long_run_mean,
        }
    )
    return features.filter("month = add_months(previous_month, 1)").drop(
        "measured", "previous_month"
    )


def train(features: DataFrame, before: date) -> VolatilityModel:
    """Fit a ridge regression on the months that ended before the given date, shrinking toward the default weights."""
    predictors = [lit(1.0), col("month_excess"), col("quarter_excess")]
    label = ln("actual") - col("usual")
    products = [
        total(row * column) for row in predictors for column in [*predictors, label]
    ]
    sums = np.reshape(
        features.filter(last_day("month") < before).agg(*products).first(),
        (len(predictors), -1),
    )
    prior = np.array(astuple(VolatilityModel()))
    weights = np.linalg.solve(
        sums[:, :-1] + _SHRINKAGE * np.eye(len(prior)), sums[:, -1] + _SHRINKAGE * prior
    )
    return VolatilityModel(*weights.round(_ROUNDING_DIGITS).tolist())


def forecast(features: DataFrame, model: VolatilityModel, since: date) -> DataFrame:
    """Return the ``forecast``, ``previous`` and ``actual`` volatility for each month from ``since`` onward."""
    excess = model.month_weight * col("month_excess") + model.quarter_weight * col(
        "quarter_excess"
    )
    prediction = exp(col("usual") + model.intercept + excess).alias("forecast")
    scoring_features = features.filter(col("month") >= since)
    return scoring_features.select(
        "ticker", month_id("month").alias("month_id"), "previous", "actual", prediction
    )
