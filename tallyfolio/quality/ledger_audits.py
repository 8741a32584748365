"""Ledger audits: find trades that are excluded from the valuation or look like data entry errors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnull,
    lag,
    lit,
    try_divide,
    upper,
    when,
)

from tallyfolio.functions.dates import date_id, in_calendar
from tallyfolio.functions.frames import union_all
from tallyfolio.functions.numbers import is_finite, total
from tallyfolio.functions.partitions import spread
from tallyfolio.operators.facts import with_last_close
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.spelling import suggest_codes
from tallyfolio.operators.staging import judge_trades
from tallyfolio.operators.timeseries import (
    date_window,
    days_in_force,
    cumulative_window,
)
from tallyfolio.quality.checks import find_duplicate_combinations
from tallyfolio.settings import UNIT_TOLERANCE
from tallyfolio.storage.scratch import materialize

_RATE_IS_MISSING = "currency_rate IS NULL OR currency_rate = 0"


def reconcile_ledger(
    raw_trades: DataFrame,
    metadata: DataFrame,
    assets: DataFrame,
    rates: Lookup,
    as_of: date,
) -> DataFrame:
    """Count raw trades by ticker and ``outcome``: either valued, or the first reason for exclusion.

    Row-level checks are applied and aggregated first, so the joins on ticker process only the aggregates.
    """
    normalized_codes = {
        "ticker": coalesce(upper("ticker"), lit("")),
        "currency_code": upper("currency_code"),
    }
    trades = rates.join(judge_trades(raw_trades).withColumns(normalized_codes))
    status = (
        when(~in_calendar(as_of), "outside_calendar")
        .when(expr(_RATE_IS_MISSING), "no_rate")
        .otherwise("valued")
    )
    counts = trades.groupBy("ticker", "reason", status.alias("fate")).agg(
        count("*").alias("trades"),
        total(F.abs("amount"), is_finite("amount")).alias("gross_amount"),
    )
    metadata_tickers = metadata.selectExpr("ticker", "true AS described").distinct()
    asset_tickers = assets.selectExpr("ticker", "true AS booked")
    exclusion_reason = when(isnull("described"), "no_metadata").when(
        isnull("booked"), "ambiguous_asset"
    )
    return (
        counts.join(
            metadata_tickers.join(asset_tickers, "ticker", "left"), "ticker", "left"
        )
        .groupBy(
            "ticker", coalesce("reason", exclusion_reason, "fate").alias("outcome")
        )
        .agg(
            F.sum("trades").alias("trades"), F.sum("gross_amount").alias("gross_amount")
        )
    )


def find_tickers_without_metadata(trades: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return traded tickers that have no metadata, each with a spelling ``suggestion``."""
    traded_tickers = trades.groupBy("ticker").agg(
        count("*").alias("trades"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known_tickers = metadata.select("ticker").distinct()
    return suggest_codes(
        materialize(traded_tickers.join(known_tickers, "ticker", "left_anti")),
        known_tickers,
        "ticker",
    )


def repeated_trades(trades: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return duplicate trades with their number of ``copies`` and the excess cost, assuming only one is valid.

    Most trades are unique, so they are repartitioned into partitions of bounded size before grouping.
    Passing an approximate ``row_count`` avoids an extra pass to count them.
    """
    columns = ["date", "ticker", "trade_price", "currency_code", "amount"]
    # Adding 0 normalizes -0.0 to 0.0 before hashing, since groupBy treats them as equal.
    hashed = trades.withColumn(
        "hash", expr("hash(date, ticker, trade_price + 0D, currency_code, amount + 0D)")
    )
    repartitioned = spread(
        hashed, trades.count() if row_count is None else row_count, "hash"
    )
    duplicates = find_duplicate_combinations(repartitioned, ["hash", *columns]).drop(
        "hash"
    )
    return duplicates.withColumnRenamed("occurrences", "copies").selectExpr(
        "*", "(copies - 1) * trade_price * amount AS excess_cost"
    )


def off_market_trades(
    trades: DataFrame, closes: DataFrame, as_of: date, tolerance: float = 0.25
) -> DataFrame:
    """Return trades whose price deviates by more than ``tolerance`` from the last close on or before the trade date.

    Each ticker's daily minimum and maximum trade prices are checked first. Only the few days that fail are joined
    back to the trades, which avoids shuffling the ledger as long as those days fit in a broadcast.
    """

    def is_off_market(price_column: str) -> Column:
        return ~try_divide(price_column, "asset_price").between(
            1 - tolerance, 1 + tolerance
        )

    trades_in_calendar = trades.filter(in_calendar(as_of))
    ranges = trades_in_calendar.groupBy("ticker", "date").agg(
        F.min("trade_price").alias("low"), F.max("trade_price").alias("high")
    )
    flagged_days = (
        with_last_close(ranges, closes, as_of)
        .filter("asset_price > 0")
        .filter(is_off_market("low") | is_off_market("high"))
    )
    candidates = Lookup(
        flagged_days.select("ticker", "date", "asset_price"), ["ticker", "date"]
    ).join(trades_in_calendar, "inner")
    ratio = try_divide("trade_price", "asset_price").alias("ratio")
    return candidates.filter(is_off_market("trade_price")).select(
        date_id("date").alias("date_id"),
        "ticker",
        "trade_price",
        "amount",
        "asset_price",
        ratio,
    )


def find_missing_market_data(valuation: DataFrame, flows: DataFrame) -> DataFrame:
    """Return tickers held on days without a price or rate, or traded on days without a rate, with counts of each."""
    is_price_missing = isnull("asset_price")
    is_rate_missing = expr(_RATE_IS_MISSING)
    holdings = valuation.filter("cumulative_amount <> 0").select(
        "ticker",
        "date",
        is_price_missing.alias("no_price"),
        is_rate_missing.alias("no_rate"),
    )
    unconverted_flows = flows.filter("cost_base IS NULL").select("ticker", "trades")
    counts = (
        union_all([holdings, unconverted_flows])
        .groupBy("ticker")
        .agg(
            count("date").alias("held_days"),
            count_if("no_price").alias("days_without_price"),
            count_if("no_rate").alias("days_without_rate"),
            expr("max(date) FILTER (WHERE no_price OR no_rate) AS last_blind_date"),
            coalesce(F.sum("trades"), lit(0)).alias("trades_without_rate"),
        )
    )
    return counts.filter(
        "days_without_price + days_without_rate + trades_without_rate > 0"
    )


def find_holding_periods(trades: DataFrame, as_of: date) -> DataFrame:
    """Return each contiguous long or short holding period per ticker, with its peak position size."""
    daily_trades = (
        trades.filter(in_calendar(as_of))
        .groupBy("ticker", "date")
        .agg(F.sum("amount").alias("amount"))
    )
    positions = daily_trades.select(
        "ticker",
        "date",
        F.sum("amount").over(cumulative_window()).alias("units"),
        days_in_force("ticker", as_of),
    )
    side = when(col("units") > UNIT_TOLERANCE, "long").when(
        col("units") < -UNIT_TOLERANCE, "short"
    )
    with_side_changes = positions.withColumns(
        {"side": side, "turned": ~side.eqNullSafe(lag(side).over(date_window()))}
    )
    with_period_ids = with_side_changes.withColumn(
        "spell", count_if("turned").over(cumulative_window())
    ).dropna(subset="side")
    periods = with_period_ids.groupBy("ticker", "spell", "side").agg(
        F.min("date").alias("start_date"),
        F.sum("days_in_force").cast("int").alias("days"),
        F.max(F.abs("units")).alias("peak_units"),
    )
    end_date = date_add("start_date", col("days") - 1)
    is_open = (end_date == as_of).alias("is_open")
    return periods.select(
        "ticker",
        "start_date",
        end_date.alias("end_date"),
        "side",
        is_open,
        "days",
        "peak_units",
    )
