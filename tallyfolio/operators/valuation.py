"""Valuation: the market value and cost of each holding, in its local currency and the base currency.

Cost is net cash flow, so a sale subtracts its proceeds. A missing price or rate results in a value of 0.
A "flow" is a row with ``amount``, ``cost`` and ``cost_base``: either a single trade or a daily aggregate of trades.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tallyfolio.functions.dates import date_id, in_calendar
from tallyfolio.functions.frames import union_all
from tallyfolio.functions.numbers import zero_if_null, zero_if_negligible, total
from tallyfolio.operators.dimensions import get_unambiguous_assets
from tallyfolio.operators.facts import get_latest_closes, union_events_and_closes
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.timeseries import (
    days_in_force,
    explode_daily,
    explode_daily_with_previous,
    cumulative_window,
)

MEASURES = (
    "cumulative_amount",
    "market_value",
    "market_value_base",
    "cumulative_cost",
    "cumulative_cost_base",
    "market_value_on_cost_currency",
)
FLOW_COLUMNS = ("amount", "cost", "cost_base")
_POSITION_COLUMNS = ("asset_price", *FLOW_COLUMNS)


def trade_days(trades: DataFrame) -> DataFrame:
    """Aggregate trades into buy and sell totals per ticker, currency and date. Sales are reported as positive numbers.

    This removes the skew from heavily traded tickers. Input already partitioned by ticker and date needs no shuffle.
    Other input is partially aggregated first, shuffling one group per ticker and day from each input split.
    """
    units_bought = greatest("amount", lit(0.0))
    units_sold = greatest(-col("amount"), lit(0.0))
    return trades.groupBy("ticker", "currency_code", "date").agg(
        count("*").alias("trades"),
        F.sum(units_bought).alias("units_bought"),
        F.sum(units_bought * col("trade_price")).alias("paid"),
        F.sum(units_sold).alias("units_sold"),
        F.sum(units_sold * col("trade_price")).alias("received"),
    )


def convert_trades(trades: DataFrame, rates: Lookup) -> DataFrame:
    """Convert trades to flows at the trade date's ``currency_rate``. ``cost_base`` is null if the rate is missing."""
    return rates.join(trades).withColumns(
        _cost_columns(col("trade_price") * col("amount"))
    )


def convert_trade_days(days: DataFrame, rates: Lookup) -> DataFrame:
    """Like ``convert_trades``, but for the daily aggregates from ``trade_days``."""
    costs = _cost_columns(col("paid") - col("received"))
    return rates.join(days).withColumns(
        {"amount": col("units_bought") - col("units_sold"), **costs}
    )


def compute_daily_valuation(
    flows: DataFrame,
    closes: DataFrame,
    spans: DataFrame,
    rates: Lookup,
    as_of: date,
    row_count: int = 0,
) -> DataFrame:
    """Value each ticker in ``spans`` on every day from its ``first_day`` through ``as_of``.

    ``flows`` and ``closes`` have one row per ticker and day, and ``spans`` provides each ticker's ID and
    ``currency_code``. The three are merged into one timeline per ticker in a single shuffle, avoiding
    joins against a per-ticker date spine. Days without events are forward-filled afterwards.
    Pass the expected output ``row_count`` to size the shuffle. Using ``packed_closes`` reduces the shuffle size.
    """
    return _with_measures(
        rates.join(
            explode_daily(
                _build_position_timeline(flows, closes, spans, as_of, row_count)
            )
        )
    )


def compute_valuation_with_previous_day(
    flows: DataFrame,
    closes: DataFrame,
    spans: DataFrame,
    rates: Lookup,
    as_of: date,
    row_count: int = 0,
) -> DataFrame:
    """Like ``compute_daily_valuation``, adding the previous day's measures, price and rate as a ``day_before`` struct.

    The struct is null on a ticker's first day. Both days are valued from the timeline, so no daily rows are sorted.
    """
    daily_df = explode_daily_with_previous(
        _build_position_timeline(flows, closes, spans, as_of, row_count),
        "ticker",
        _POSITION_COLUMNS,
    )
    asset_columns = ("ticker", "ticker_id", "currency_code")
    current_position = struct("date", *_POSITION_COLUMNS).alias("today")
    previous_df = daily_df.select(
        *asset_columns,
        current_position,
        "day_before",
        date_sub("date", 1).alias("date"),
        "day_before.*",
    )
    previous_valuation = when(
        isnotnull("day_before"), struct("asset_price", "currency_rate", *MEASURES)
    )
    current_df = _with_measures(rates.join(previous_df)).select(
        *asset_columns, "today.*", previous_valuation.alias("day_before")
    )
    return _with_measures(rates.join(current_df))


def collapse_prior_history(
    flows: DataFrame, closes: DataFrame, spans: Lookup, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return flows and closes with all rows before each ticker's ``first_day`` aggregated into that day.

    This keeps older history out of the shuffle when only recent days need to be valued.
    """
    clamped_date = greatest("date", "first_day").alias("date")
    flows, closes = (
        spans.join(df.filter(in_calendar(as_of)), "inner", ["first_day"])
        for df in (flows, closes)
    )
    return (
        flows.groupBy("ticker", clamped_date).agg(
            *(F.sum(column).alias(column) for column in FLOW_COLUMNS)
        ),
        closes.groupBy("ticker", clamped_date).agg(
            max_by("price", "date").alias("price")
        ),
    )


def compute_valuation_on_day(
    flows: DataFrame, prices: DataFrame, metadata: DataFrame, rates: Lookup, as_of: date
) -> DataFrame:
    """Return a single day of ``compute_daily_valuation`` for all unambiguous tickers, with their metadata.

    Scans the flows (across all dates) and the prices once each, without building the daily history.
    """
    is_in_calendar = in_calendar(as_of)
    totals = flows.groupBy("ticker", "currency_code").agg(
        *(total(column, is_in_calendar).alias(column) for column in FLOW_COLUMNS)
    )
    positions = get_unambiguous_assets(totals, metadata).join(
        get_latest_closes(prices, as_of), "ticker", "left"
    )
    return _with_measures(rates.join(positions.withColumn("date", lit(as_of))))


def select_snapshot_columns(valuation: DataFrame, *extra_columns: str) -> DataFrame:
    """Project a valuation onto the schema of the ``daily_snapshot`` mart, plus any extra columns."""
    return valuation.select(
        date_id("date").alias("date_id"),
        "ticker_id",
        "ticker",
        *MEASURES,
        *extra_columns,
    )


def _build_position_timeline(
    flows: DataFrame, closes: DataFrame, spans: DataFrame, as_of: date, row_count: int
) -> DataFrame:
    """Return each ticker's cumulative flows, latest price and ``days_in_force`` after each event."""
    events = union_all(
        [
            flows.filter(in_calendar(as_of)).select("ticker", "date", *FLOW_COLUMNS),
            spans.selectExpr(
                "ticker", "first_day AS date", "ticker_id", "currency_code"
            ),
        ]
    )
    window = cumulative_window()
    timeline = union_events_and_closes(events, closes, as_of, row_count).select(
        "ticker",
        "date",
        F.max("ticker_id").over(window).alias("ticker_id"),
        last("currency_code", ignorenulls=True).over(window).alias("currency_code"),
        last("price", ignorenulls=True).over(window).alias("asset_price"),
        *(F.sum(column).over(window).alias(column) for column in FLOW_COLUMNS),
        days_in_force("ticker", as_of),
    )
    # The currency is null before a ticker's first day and for tickers without a span, so this drops both.
    return timeline.filter("currency_code IS NOT NULL")


def _cost_columns(net_cost: Column) -> dict[str, Column]:
    return {"cost": net_cost, "cost_base": try_divide(net_cost, "currency_rate")}


def _with_measures(positions: DataFrame) -> DataFrame:
    """Derive the six measures from the cumulative flows, ``asset_price`` and ``currency_rate``."""
    cumulative_df = positions.withColumns(
        {
            "cumulative_amount": zero_if_negligible(zero_if_null("amount")),
            "cumulative_cost": zero_if_null("cost"),
            "cumulative_cost_base": zero_if_null("cost_base"),
        }
    )
    return cumulative_df.withColumns(_market_value_columns()).drop(*FLOW_COLUMNS)


def _market_value_columns() -> dict[str, Column]:
    market_value = col("cumulative_amount") * col("asset_price")
    columns = {
        "market_value": market_value,
        "market_value_base": try_divide(market_value, "currency_rate"),
        "market_value_on_cost_currency": market_value
        * try_divide("cumulative_cost_base", "cumulative_cost"),
    }
    # Adding 0 turns the -0.0 of a closed position into 0.0.
    return {name: zero_if_null(column + 0.0) for name, column in columns.items()}
