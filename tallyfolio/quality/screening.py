"""Reject staged rows that would fail a quality check, so that marts built from the valid rows pass every check."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from tallyfolio.functions.dates import in_calendar
from tallyfolio.operators.fetching import compute_net_positions
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.staging import Staged
from tallyfolio.quality.checks import (
    is_negative,
    is_oversold,
    find_duplicate_combinations,
)
from tallyfolio.storage.scratch import materialize


class ScreeningResult(NamedTuple):
    """Staged rows split into valid (``kept``) and rejected (``set_aside``), with each row in exactly one.

    ``set_aside`` is keyed by staging relation name, and its DataFrames have a ``reason`` column.
    """

    kept: Staged
    set_aside: dict[str, DataFrame]


def screen(staged: Staged, as_of: date) -> ScreeningResult:
    """Apply row-level validation, then ticker-level validation based on the remaining rows."""
    prices = staged.prices.withColumn(
        "reason", when(is_negative("price"), "negative_price")
    )
    rates = staged.rates.withColumn(
        "reason", when(col("rate") <= 0, "rate_not_positive")
    )
    metadata = materialize(_screen_metadata(staged.metadata))
    invalid_tickers = _find_invalid_tickers(
        staged.trades, _filter_valid_rows(metadata), as_of
    )
    trades = _screen_trades(staged.trades, invalid_tickers, as_of)
    valid = {
        "trades": _filter_valid_rows(trades),
        "identified_trades": _filter_valid_rows(
            _screen_trades(staged.identified_trades, invalid_tickers, as_of)
        ),
        "prices": _filter_valid_rows(prices),
        "rates": _filter_valid_rows(rates),
        "metadata": _filter_valid_rows(metadata),
    }
    screened = {
        "stage_trades": trades,
        "stage_prices": prices.distinct(),
        "stage_fx_rates": rates,
        "stage_metadata": metadata,
    }
    return ScreeningResult(
        Staged(valid),
        {name: df.filter("reason IS NOT NULL") for name, df in screened.items()},
    )


def _filter_valid_rows(screened: DataFrame) -> DataFrame:
    return screened.filter("reason IS NULL").drop("reason")


def _screen_metadata(metadata: DataFrame) -> DataFrame:
    with_counts = metadata
    for column in ("ticker", "asset_name"):
        duplicates = find_duplicate_combinations(metadata, [column]).withColumnRenamed(
            "occurrences", f"rows_of_{column}"
        )
        with_counts = Lookup(duplicates, [column]).join(with_counts)
    reason = when(col("rows_of_ticker") > 1, "repeated_ticker").when(
        col("rows_of_asset_name") > 1, "shared_name"
    )
    return with_counts.select(*metadata.columns, reason.alias("reason"))


def _trade_rejection_reason(as_of: date) -> Column:
    return when(is_negative("trade_price"), "negative_price").when(
        ~in_calendar(as_of), "outside_calendar"
    )


def _find_invalid_tickers(
    trades: DataFrame, metadata: DataFrame, as_of: date
) -> Lookup:
    positions = compute_net_positions(
        trades.filter(_trade_rejection_reason(as_of).isNull())
    )
    ticker_stats = positions.groupBy("ticker").agg(
        count("*").alias("currencies"), F.sum("amount").alias("units")
    )
    reason = (
        when(isnull("asset_name"), "no_metadata")
        .when(col("currencies") > 1, "several_currencies")
        .when(is_oversold("units"), "oversold")
    )
    with_metadata = ticker_stats.join(metadata, "ticker", "left")
    return Lookup(
        with_metadata.select("ticker", reason.alias("ticker_fault")).dropna(),
        ["ticker"],
    )


def _screen_trades(
    trades: DataFrame, invalid_tickers: Lookup, as_of: date
) -> DataFrame:
    reason = coalesce(_trade_rejection_reason(as_of), "ticker_fault").alias("reason")
    return invalid_tickers.join(trades).select(*trades.columns, reason)
