"""Fact tables for trades, and for prices and exchange rates forward-filled to every calendar day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    isnull,
    last,
    lit,
    map_from_entries,
    sort_array,
    struct,
    trunc,
)

from tallyfolio.functions.dates import date_id, explode_date_range, in_calendar
from tallyfolio.functions.frames import union_all
from tallyfolio.functions.keys import daily_row_id
from tallyfolio.functions.partitions import spread
from tallyfolio.operators.timeseries import (
    forward_fill_daily,
    days_in_force,
    explode_daily,
    cumulative_window,
)
from tallyfolio.settings import BASE_CURRENCY, CALENDAR_START


def get_daily_closes(prices: DataFrame, *period_cols: Column) -> DataFrame:
    """Deduplicate to one price per ticker and date. Raw rows have no load timestamp, so the highest price is kept.

    ``period_cols`` are additional grouping columns derived from the date.
    """
    return prices.groupBy("ticker", "date", *period_cols).agg(
        F.max("price").alias("price")
    )


def packed_closes(prices: DataFrame, row_count: int = 0) -> DataFrame:
    """Pack the daily closes into one row per ticker and month, with a ``closes`` map from date to price.

    This shuffles far less data than one row per close, and each map has at most 31 entries.
    If given, ``row_count`` (the number of price rows) is used to size the shuffle.
    """
    month = trunc("date", "month")
    closes = get_daily_closes(
        spread(prices, row_count, "ticker", month), month.alias("month")
    )
    price_by_date = map_from_entries(sort_array(collect_list(struct("date", "price"))))
    return (
        closes.groupBy("ticker", "month")
        .agg(price_by_date.alias("closes"))
        .drop("month")
    )


def unpack_closes(packed: DataFrame) -> DataFrame:
    """Explode the output of ``packed_closes`` back to one row per ticker and date."""
    return packed.select("ticker", explode("closes").alias("date", "price"))


def union_events_and_closes(
    events: DataFrame, closes: DataFrame, as_of: date, row_count: int = 0
) -> DataFrame:
    """Union dated events with the closes in the calendar range, partitioned by ticker and sized for ``row_count`` rows.

    ``closes`` may be daily or packed. Packed closes are exploded only after the shuffle.
    """
    if "closes" not in closes.columns:
        closes = closes.filter(in_calendar(as_of)).select("ticker", "date", "price")
        return spread(union_all([events, closes]), row_count, "ticker")
    partitioned = spread(union_all([events, closes]), row_count, "ticker")
    exploded = partitioned.select(
        *events.columns, explode_outer("closes").alias("close_date", "price")
    )
    filtered = exploded.filter(isnull("close_date") | in_calendar(as_of, "close_date"))
    return filtered.withColumn("date", coalesce("date", "close_date")).drop(
        "close_date"
    )


def get_latest_closes(prices: DataFrame, as_of: date) -> DataFrame:
    """Return each ticker's latest close in the calendar range, as ``price_date`` and ``asset_price``."""
    latest = (
        prices.filter(in_calendar(as_of))
        .groupBy("ticker")
        .agg(F.max(struct("date", "price")).alias("last"))
    )
    return latest.selectExpr(
        "ticker", "last.date AS price_date", "last.price AS asset_price"
    )


def with_last_close(
    ticker_days: DataFrame, closes: DataFrame, as_of: date
) -> DataFrame:
    """As-of join each (ticker, date) row to the latest close on or before that date, added as ``asset_price``."""
    combined = union_all([ticker_days, closes.filter(in_calendar(as_of))])
    closes_first = Window.partitionBy("ticker").orderBy("date", isnull("price"))
    last_close = last("price", ignorenulls=True).over(
        closes_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn("asset_price", last_close)
        .filter("price IS NULL")
        .drop("price")
    )


def forward_fill_prices(
    closes: DataFrame, spans: DataFrame, as_of: date, row_count: int = 0
) -> DataFrame:
    """Forward-fill a daily ``asset_price`` for each ticker in ``spans``, starting on its ``first_day``.

    Prices are never backfilled, so days before the first close have a null price.
    If given, ``row_count`` (the number of output rows) is used to size the shuffle.
    """
    span_starts = spans.selectExpr("ticker", "first_day AS date", "ticker_id")
    window = cumulative_window()
    timeline = union_events_and_closes(span_starts, closes, as_of, row_count).select(
        "ticker",
        "date",
        F.max("ticker_id").over(window).alias("ticker_id"),
        last("price", ignorenulls=True).over(window).alias("asset_price"),
        days_in_force("ticker", as_of),
    )
    # ticker_id is null before a ticker's first day, and always null for a ticker without a span.
    return explode_daily(timeline.filter("ticker_id IS NOT NULL"))


def forward_fill_rates(
    rates: DataFrame, as_of: date, base_currency: str | None = BASE_CURRENCY
) -> DataFrame:
    """Forward-fill a daily ``currency_rate`` for each currency, from its first quote through ``as_of``.

    The base currency always has a rate of 1. With ``base_currency=None`` it is treated like any other
    currency, so holdings in it cannot be valued unless the rate table quotes it.
    """
    quotes = rates.filter(in_calendar(as_of)).select("currency_code", "date", "rate")
    if base_currency is not None:
        base_rate = rates.sparkSession.range(1, numPartitions=1).select(
            lit(base_currency).alias("currency_code"),
            lit(CALENDAR_START).alias("date"),
            lit(1.0).alias("rate"),
        )
        quotes = quotes.filter(col("currency_code") != base_currency).union(
            base_rate.filter(in_calendar(as_of))
        )
    return forward_fill_daily(quotes, "currency_code", as_of).withColumnRenamed(
        "rate", "currency_rate"
    )


def build_day_grid(spans: DataFrame, as_of: date) -> DataFrame:
    """Explode each span into one row per ``date`` from its ``first_day`` through ``as_of``."""
    return spans.withColumn(
        "date", explode_date_range(col("first_day"), lit(as_of))
    ).drop("first_day")


def build_trade_facts(trades: DataFrame) -> DataFrame:
    """Build trade facts by adding the date key to trades that already have a ``transaction_id`` and ``ticker_id``."""
    keys = [date_id("date").alias("date_id"), "ticker_id", "ticker"]
    return trades.select("transaction_id", *keys, "trade_price", "amount")


def build_price_facts(daily_prices: DataFrame) -> DataFrame:
    """Build price facts from forward-filled prices, keyed to the calendar and asset dimensions."""
    keys = [date_id("date").alias("date_id"), "ticker_id", "ticker"]
    return daily_prices.select(
        daily_row_id("ticker").alias("asset_price_id"), *keys, "asset_price"
    )


def build_rate_facts(daily_rates: DataFrame) -> DataFrame:
    """Build exchange rate facts from forward-filled rates, keyed to the calendar dimension."""
    row_id = daily_row_id("currency_code").alias("currency_rate_id")
    return daily_rates.select(
        row_id, date_id("date").alias("date_id"), "currency_code", "currency_rate"
    )
