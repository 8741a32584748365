"""Portfolio performance and attribution over time.

``snapshot`` is the mart, keyed by ``date_id``. ``valuation`` and ``flows`` are the ``daily_valuation`` and
``daily_flows`` of a ``Portfolio``, keyed by ``date``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lag,
    last_day,
    least,
    min_by,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from tallyfolio.analytics.gains import asset_gain, fx_gain, total_gain
from tallyfolio.functions.dates import date_id, month_id
from tallyfolio.functions.numbers import zero_if_null, total
from tallyfolio.operators.timeseries import date_window


def compute_daily_portfolio_value(snapshot: DataFrame) -> DataFrame:
    """Return the portfolio's total value, net cost and gain for each day."""
    daily_totals = snapshot.groupBy("date_id").agg(
        F.sum("market_value_base").alias("value_base"),
        F.sum("cumulative_cost_base").alias("cost_base"),
    )
    return daily_totals.withColumn("total_gain", col("value_base") - col("cost_base"))


def compute_time_weighted_return(daily_values: DataFrame) -> DataFrame:
    """Build a growth index from ``compute_daily_portfolio_value`` output, excluding the effect of cash flows."""
    ordered_window = Window.orderBy("date_id")
    previous_value = lag("value_base").over(ordered_window)
    net_flow = col("cost_base") - lag("cost_base").over(ordered_window)
    factor = when(
        previous_value > 0, (col("value_base") - net_flow) / previous_value
    ).otherwise(1.0)
    running_window = _cumulative_window("date_id")
    return (
        daily_values.select("date_id", factor.alias("day_factor"))
        .withColumn("growth", product("day_factor").over(running_window))
        .withColumn("peak_ratio", col("growth") / F.max("growth").over(running_window))
    )


def convert_valuation_to_currency(
    valuation: DataFrame, flows: DataFrame, daily_rates: DataFrame, currency: str
) -> DataFrame:
    """Return daily ``value`` and ``cost`` in ``currency``. Costs are converted at the trade-date ``rate``."""
    daily_values = valuation.groupBy("date").agg(
        F.sum("market_value_base").alias("value_base")
    )
    invested = flows.groupBy("date").agg(F.sum("cost_base").alias("invested_base"))
    rates = daily_rates.filter(col("currency_code") == currency).selectExpr(
        "date", "currency_rate AS rate"
    )
    joined = daily_values.join(invested, "date", "left").join(rates, "date", "left")
    cost = F.sum(col("invested_base") * col("rate")).over(_cumulative_window("date"))
    value = col("value_base") * col("rate")
    return joined.select(
        date_id("date").alias("date_id"),
        "rate",
        zero_if_null(value).alias("value"),
        zero_if_null(cost).alias("cost"),
    )


def build_monthly_statements(valuation: DataFrame, as_of: date) -> DataFrame:
    """Return opening value, net investment, asset gain, FX gain and closing value per asset and month."""

    def previous_month(amount: Column) -> Column:
        return lag(amount, default=0.0).over(date_window())

    def monthly_change(amount: Column) -> Column:
        return amount - previous_month(amount)

    month_ends = valuation.filter(
        (col("date") == last_day("date")) | (col("date") == as_of)
    )
    return month_ends.select(
        "ticker",
        month_id("date").alias("month_id"),
        previous_month(col("market_value_base")).alias("opening_value"),
        monthly_change(col("cumulative_cost_base")).alias("net_invested"),
        monthly_change(asset_gain()).alias("asset_gain"),
        monthly_change(fx_gain()).alias("fx_gain"),
        col("market_value_base").alias("closing_value"),
    )


def compute_daily_gain_attribution(valuation: DataFrame) -> DataFrame:
    """Return the change in gain and the price and FX effects on overnight positions, per day and currency.

    An ``overnight_valuation`` already has the ``day_before`` column. Other inputs require a sort to derive it.
    """
    if "day_before" not in valuation.columns:
        state = struct(
            "cumulative_amount",
            "asset_price",
            "currency_rate",
            "market_value_base",
            "cumulative_cost_base",
        )
        valuation = valuation.withColumn("day_before", lag(state).over(date_window()))
    previous_gain = col("day_before.market_value_base") - col(
        "day_before.cumulative_cost_base"
    )
    overnight = valuation.select(
        "date",
        "currency_code",
        col("asset_price").alias("price"),
        col("currency_rate").alias("rate"),
        col("day_before.cumulative_amount").alias("units"),
        col("day_before.asset_price").alias("price_before"),
        col("day_before.currency_rate").alias("rate_before"),
        (total_gain() - previous_gain).alias("gain_change"),
    )
    has_market_data = expr(
        "price_before IS NOT NULL AND rate <> 0 AND rate_before <> 0"
    )
    attribution = (
        overnight.dropna(subset="units")
        .groupBy("date", "currency_code")
        .agg(
            total(
                expr("units * (price - price_before) / rate_before"), has_market_data
            ).alias("price_effect"),
            total(
                expr("units * price * (1 / rate - 1 / rate_before)"), has_market_data
            ).alias("fx_effect"),
            F.sum("gain_change").alias("gain_change"),
        )
    )
    return attribution.select(
        date_id("date").alias("date_id"), *attribution.columns[1:]
    )


def compute_concentration(valuation: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's largest holding weight, combined ``top_n`` weight and Herfindahl index.

    Spark limits each partition to ``top_n`` rows per day before ranking, so no task processes a full day's rows.
    """
    holdings = valuation.filter("market_value_base > 0").selectExpr(
        "date", "ticker", "market_value_base AS value"
    )
    totals = holdings.groupBy("date").agg(
        count("*").alias("holdings"),
        F.sum("value").alias("total"),
        expr("sum(value * value) AS squares"),
    )
    rank = row_number().over(
        Window.partitionBy("date").orderBy(desc("value"), "ticker")
    )
    top_holdings = (
        holdings.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .groupBy("date")
        .agg(
            min_by("ticker", "place").alias("largest_ticker"),
            F.max("value").alias("largest"),
            F.sum("value").alias("top_value"),
        )
    )
    return totals.join(top_holdings, "date").select(
        date_id("date").alias("date_id"),
        "holdings",
        "largest_ticker",
        expr("largest / total AS largest_weight"),
        expr(f"top_value / total AS top{top_n}_weight"),
        expr("squares / total / total AS herfindahl"),
    )


def compute_monthly_turnover(valuation: DataFrame, flows: DataFrame) -> DataFrame:
    """Return monthly purchases, sales and turnover (the lesser of the two divided by average portfolio value)."""
    month = month_id("date").alias("month_id")
    daily_values = valuation.groupBy("date").agg(
        F.sum("market_value_base").alias("value_base")
    )
    average_values = daily_values.groupBy(month).agg(
        avg("value_base").alias("average_value")
    )
    trade_totals = flows.groupBy(month).agg(
        F.sum("trades").alias("trades"),
        F.sum(try_divide("paid", "currency_rate")).alias("bought_base"),
        F.sum(try_divide("received", "currency_rate")).alias("sold_base"),
    )
    monthly = trade_totals.join(average_values, "month_id", "right").fillna(
        0, ["trades", "bought_base", "sold_base"]
    )
    turnover = least("bought_base", "sold_base") / col("average_value")
    return monthly.withColumn("turnover", when(col("average_value") > 0, turnover))


def _cumulative_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned running window. Use only for portfolio totals, which have one row per calendar day."""
    return Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
