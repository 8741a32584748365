"""Money-weighted return (IRR): the annual rate at which an asset's cash flows compound to its current value."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    datediff,
    lit,
    sort_array,
    struct,
)

from tallyfolio.functions.numbers import zero_if_null

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
_DAYS_PER_YEAR = 365
_BISECTION_ITERATIONS = math.ceil(math.log2((HIGHEST_RATE - LOWEST_RATE) / 1e-9))


def compute_money_weighted_return(
    flows: DataFrame, closing: DataFrame, as_of: date
) -> DataFrame:
    """Compute each ticker's ``annual_return``. ``solved`` is false unless the rate bounds bracket a root.

    ``flows`` has one row per ticker and day, so each collected list is bounded by the number of calendar days.
    """
    years = datediff(lit(as_of), "date") / _DAYS_PER_YEAR
    flow = struct(years.alias("years"), zero_if_null("cost_base").alias("invested"))
    ticker_flows = flows.groupBy("ticker").agg(
        sort_array(collect_list(flow)).alias("flows")
    )
    with_final_value = ticker_flows.join(
        closing.selectExpr("ticker", "market_value_base AS final_value"), "ticker"
    )
    rate = arrow_udf(_bisect, "double")("flows.years", "flows.invested", "final_value")
    return with_final_value.withColumn("annual_return", rate).selectExpr(
        "ticker",
        "bigint(size(flows)) AS flow_days",
        "final_value",
        "annual_return IS NOT NULL AS solved",
        "annual_return",
    )


def _bisect(years: pa.Array, invested: pa.Array, final_values: pa.Array) -> pa.Array:
    """Solve for the IRR of every ticker in a batch using vectorised bisection."""
    targets = final_values.to_numpy()
    ticker_indices = np.repeat(
        np.arange(len(targets)), years.value_lengths().to_numpy()
    )
    flow_years = years.flatten().to_numpy()
    amounts = invested.flatten().to_numpy()

    def residual_sign(rates: np.ndarray) -> np.ndarray:
        future_values = amounts * np.exp(np.log1p(rates)[ticker_indices] * flow_years)
        return np.sign(
            np.bincount(ticker_indices, future_values, len(targets)) - targets
        )

    low = np.full(len(targets), LOWEST_RATE)
    high = np.full(len(targets), HIGHEST_RATE)
    sign_at_low = residual_sign(low)
    bracketed = sign_at_low * residual_sign(high) < 0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        root_is_higher = residual_sign(mid) == sign_at_low
        low = np.where(root_is_higher, mid, low)
        high = np.where(root_is_higher, high, mid)
    return pa.array((low + high) / 2, mask=~bracketed)
