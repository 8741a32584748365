"""Data quality audits of the price history: conflicts, gaps, spikes and stale prices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    datediff,
    get,
    isnull,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
)

from tallyfolio.functions.dates import in_calendar, count_weekdays_between
from tallyfolio.functions.frames import with_columns_evaluated_once
from tallyfolio.operators.facts import get_latest_closes
from tallyfolio.operators.timeseries import date_window
from tallyfolio.settings import UNIT_TOLERANCE


def price_conflicts(prices: DataFrame) -> DataFrame:
    """Return each (date, ticker) with multiple distinct prices, along with their count and range."""
    daily_stats = prices.groupBy("date", "ticker").agg(
        count_distinct("price").alias("prices"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    return daily_stats.filter("prices > 1")


def find_stale_holdings(
    trades: DataFrame, prices: DataFrame, as_of: date, max_age_days: int = 5
) -> DataFrame:
    """Return held tickers whose latest price is missing or older than ``max_age_days``."""
    positions = (
        trades.filter(in_calendar(as_of))
        .groupBy("ticker")
        .agg(F.sum("amount").alias("units"))
    )
    holdings = positions.filter(col("units") > UNIT_TOLERANCE).join(
        get_latest_closes(prices, as_of), "ticker", "left"
    )
    with_price_age = holdings.select(
        "ticker",
        "units",
        col("price_date").alias("last_price_date"),
        col("asset_price").alias("last_price"),
        datediff(lit(as_of), "price_date").alias("age_days"),
    )
    return with_price_age.filter(isnull("age_days") | (col("age_days") > max_age_days))


def find_price_gaps(prices: DataFrame, as_of: date, min_weekdays: int = 2) -> DataFrame:
    """Return each ticker's consecutive price dates that have at least ``min_weekdays`` weekdays between them."""
    dates = prices.filter(in_calendar(as_of)).select("ticker", "date").distinct()
    pairs = dates.select(
        "ticker",
        col("date").alias("last_date"),
        lead("date").over(date_window()).alias("next_date"),
    )
    gaps = pairs.withColumn(
        "missing_weekdays", count_weekdays_between(col("last_date"), col("next_date"))
    )
    return gaps.filter(col("missing_weekdays") >= min_weekdays)


def find_price_spikes(
    quotes: DataFrame, lookback: int = 20, min_history: int = 5, tolerance: float = 0.5
) -> DataFrame:
    """Return quotes whose relative deviation from the median of the prior ``lookback`` quotes exceeds ``tolerance``.

    Slicing one array per ticker, bounded in size by the calendar, is much cheaper than a sliding window
    that collects a new list for every row. A min/max prefilter limits the median computation to candidate outliers.
    """
    low, high = 1 - tolerance, 1 + tolerance
    series = quotes.groupBy("ticker").agg(
        sort_array(collect_list(struct("date", "price"))).alias("quotes")
    )
    exploded = with_columns_evaluated_once(
        series, prices=col("quotes.price")
    ).selectExpr("ticker", "prices", "posexplode(quotes) AS (earlier, quote)")
    lookback_expr = f"slice(prices, greatest(earlier - {lookback}, 0) + 1, least(earlier, {lookback})) AS recent"
    with_history = exploded.filter(col("earlier") >= min_history).selectExpr(
        "ticker", "quote.*", lookback_expr
    )
    candidates = with_history.filter(
        f"price / array_max(recent) < {low}d OR price / array_min(recent) > {high}d"
    )
    with_median = with_columns_evaluated_once(
        candidates, median_price=_median(sort_array("recent"))
    )
    ratios = with_median.selectExpr(
        "ticker", "date", "price", "median_price", "price / median_price AS ratio"
    )
    return ratios.filter(~col("ratio").between(low, high))


def _median(sorted_array: Column) -> Column:
    count = size(sorted_array)
    return (
        get(sorted_array, shiftright(count - 1, 1))
        + get(sorted_array, shiftright(count, 1))
    ) / 2
