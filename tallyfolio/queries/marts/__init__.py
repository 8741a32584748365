"""Queries for the star schema, the daily valuation, and their intermediate steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.functions.dates import date_id, in_calendar
from tallyfolio.functions.keys import ticker_id
from tallyfolio.functions.numbers import zero_if_null
from tallyfolio.operators import dimensions, facts
from tallyfolio.operators.timeseries import forward_fill_daily
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.queries.common import AS_OF, read_staged


def dim_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded ticker with its surrogate key, name, exchange and currency."""
    return Portfolio.read(spark, data_dir, AS_OF).dim_assets()


def dim_date(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return one row per day from the earliest trade, price or FX rate through ``as_of``."""
    return Portfolio.read(spark, data_dir, as_of).dim_date()


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with their dimension keys, for tickers with exactly one currency and one description."""
    return Portfolio.read(spark, data_dir, AS_OF).fact_transactions()


def fact_asset_prices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each asset's price, forward-filled to every calendar day."""
    return Portfolio.read(spark, data_dir, as_of).fact_asset_prices()


def fact_fx_rates(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each asset currency's FX rate, forward-filled to every calendar day."""
    return Portfolio.read(spark, data_dir, as_of).fact_fx_rates()


def daily_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the position, market value and net cost per asset and day, in local and base currency."""
    return Portfolio.read(spark, data_dir, as_of).daily_snapshot()


def trades_at_fx(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Convert each trade to the base currency at the latest FX rate as of its trade date."""
    columns = [
        "ticker",
        "currency_code",
        "trade_price",
        "amount",
        "currency_rate",
        "cost",
        "cost_base",
    ]
    return (
        Portfolio.read(spark, data_dir, as_of)
        .valued_trades()
        .select(date_id("date").alias("date_id"), *columns)
    )


def daily_trade_flows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the net units and cash traded per asset and day."""
    return (
        Portfolio.read(spark, data_dir, as_of)
        .daily_flows()
        .select(
            date_id("date").alias("date_id"),
            "ticker",
            "trades",
            col("amount").alias("daily_amount"),
            col("cost").alias("daily_cost"),
            zero_if_null("cost_base").alias("daily_cost_base"),
        )
    )


def running_position(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the end-of-day position per asset and day."""
    return daily_snapshot(spark, data_dir, as_of).select(
        "date_id", "ticker", "cumulative_amount"
    )


def running_cost(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the cumulative net cost per asset and day, in local and base currency."""
    return daily_snapshot(spark, data_dir, as_of).select(
        "date_id", "ticker", "cumulative_cost", "cumulative_cost_base"
    )


def calendar_bounds(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the calendar's start and end dates."""
    return Portfolio.read(spark, data_dir, as_of).calendar_bounds()


def date_spine(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return one row per calendar day, without date attributes."""
    return dimensions.build_date_spine(calendar_bounds(spark, data_dir, as_of))


def asset_day_grid(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every combination of asset and calendar day that the daily fact tables must contain."""
    grid = facts.build_day_grid(
        Portfolio.read(spark, data_dir, as_of).asset_spans(), as_of
    )
    return grid.select(date_id("date").alias("date_id"), "ticker")


def forward_fill(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Forward-fill the daily price and quote date of every quoted ticker, traded or not, from its first quote."""
    closes = facts.get_daily_closes(read_staged(spark, data_dir).prices).filter(
        in_calendar(as_of)
    )
    return forward_fill_daily(
        closes.withColumn("price_date", col("date")), "ticker", as_of
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``ticker_id`` of every traded ticker, including those not yet in the asset dimension."""
    return (
        read_staged(spark, data_dir)
        .trades.select("ticker")
        .distinct()
        .withColumn("ticker_id", ticker_id())
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``date_id`` of every date in the ledger, including those outside the calendar."""
    return (
        read_staged(spark, data_dir)
        .trades.select("date")
        .distinct()
        .withColumn("date_id", date_id("date"))
    )
