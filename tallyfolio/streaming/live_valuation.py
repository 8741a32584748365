"""Keep every holding's value current between builds, as trades, prices and rates arrive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from tallyfolio.concurrency import run_concurrently
from tallyfolio.functions.numbers import zero_if_null, zero_if_negligible, value_in_base
from tallyfolio.operators.staging import clean_fetched_prices, clean_rates, clean_trades
from tallyfolio.settings import BASE_CURRENCY
from tallyfolio.sources.inbox import get_accepted_trades, parse_sheets
from tallyfolio.sources.responses import parse_fetched_prices, parse_fetched_rates
from tallyfolio.sources.schemas import FX_RESPONSES, PRICE_RESPONSES, TRADE_INBOX
from tallyfolio.storage.warehouse import Warehouse
from tallyfolio.streaming.jobs import (
    INITIAL_STATE_BATCH_ID,
    SeenFiles,
    StreamJob,
    for_each_batch,
    multiplex_streams,
    demultiplex_table,
)
from tallyfolio.streaming.market_data import (
    QUOTE_TYPE,
    latest_quote_agg,
    aggregate_rate_totals,
)

INPUTS = (TRADE_INBOX, PRICE_RESPONSES, FX_RESPONSES)
_NAME = "live_valuation"


def build_valuation_job(
    streams: Mapping[str, DataFrame],
    closing: DataFrame,
    raw_rates: DataFrame,
    as_of: date,
    warehouse: Warehouse,
) -> StreamJob:
    """Build a job that applies ``INPUTS`` to the ``closing`` valuation at ``as_of``. Tickers not in it are ignored."""
    state = _LiveValuationState(warehouse.held(), as_of)
    state.start(closing, raw_rates)
    multiplexed = multiplex_streams({name: streams[name] for name in INPUTS})
    return StreamJob(
        for_each_batch(multiplexed, warehouse, _NAME, state.advance), state.read
    )


class _LiveValuationState:
    """The job's state: one row per ticker with its units, latest quote and value, and one row per currency.

    Each batch upserts only the holdings whose units, quote or rate changed.
    """

    def __init__(self, warehouse: Warehouse, as_of: date):
        self._warehouse = warehouse
        self._as_of = as_of
        self._holdings = warehouse.keyed_table(_NAME, ["ticker"])
        self._seen = SeenFiles(warehouse, _NAME)
        self._rates = warehouse.table(f"{_NAME}_rates")

    def read(self) -> DataFrame:
        return self._holdings.read().select(
            "ticker", "units", "price", "currency_rate", "value_base"
        )

    def start(self, closing: DataFrame, raw_rates: DataFrame) -> None:
        self._rates.replace(
            _filter_latest_day(aggregate_rate_totals(clean_rates(raw_rates))),
            INITIAL_STATE_BATCH_ID,
        )
        opening = closing.withColumnsRenamed(
            {"cumulative_amount": "net_amount", "asset_price": "price"}
        )
        opening = opening.withColumn("quote", lit(None).cast(QUOTE_TYPE))
        self._holdings.merge(
            self._valued(opening, INITIAL_STATE_BATCH_ID), INITIAL_STATE_BATCH_ID
        )

    def advance(self, batch_df: DataFrame, batch: int) -> None:
        traded_units, latest_quotes, _ = run_concurrently(
            self._warehouse.spark,
            lambda: _sum_traded_units(
                self._seen.first_deliveries(
                    demultiplex_table(batch_df, TRADE_INBOX), batch
                )
            ),
            lambda: _get_latest_quotes(
                demultiplex_table(batch_df, PRICE_RESPONSES), self._as_of
            ),
            lambda: self._add_rates(demultiplex_table(batch_df, FX_RESPONSES), batch),
        )
        quote = greatest("quote", "new_quote")
        changes = {
            "net_amount": col("net_amount") + zero_if_null("traded"),
            "quote": quote,
            "price": coalesce(quote["price"], "price"),
        }
        state = struct("net_amount", "quote", "currency_rate")
        previous = self._holdings.read(before=batch).withColumn("before", state)
        updated = (
            previous.join(traded_units, "ticker", "left")
            .join(latest_quotes, "ticker", "left")
            .withColumns(changes)
        )
        self._holdings.merge(
            self._valued(updated, batch, "before").filter(
                ~state.eqNullSafe(col("before"))
            ),
            batch,
        )

    def _add_rates(self, responses: DataFrame, batch: int) -> None:
        totals = self._rates.read(before=batch).unionByName(
            aggregate_rate_totals(clean_rates(parse_fetched_rates(responses)))
        )
        sums = (F.sum(name).alias(name) for name in ("quotes", "rate_sum"))
        self._rates.replace(
            _filter_latest_day(totals.groupBy("currency_code", "date").agg(*sums)),
            batch,
        )

    def _valued(
        self, positions: DataFrame, batch: int, *extra_columns: str
    ) -> DataFrame:
        units = zero_if_negligible(col("net_amount"))
        rate = when(col("currency_code") == BASE_CURRENCY, 1.0).otherwise(
            expr("rate_sum / quotes")
        )
        # The rates table has one row per currency, so it is small enough for Spark to broadcast automatically.
        return positions.join(
            self._rates.read_batch(batch), "currency_code", "left"
        ).select(
            "ticker",
            "currency_code",
            "net_amount",
            "quote",
            "price",
            units.alias("units"),
            rate.alias("currency_rate"),
            value_in_base(units, col("price"), rate).alias("value_base"),
            *extra_columns,
        )


def _sum_traded_units(files: DataFrame) -> DataFrame:
    return (
        clean_trades(get_accepted_trades(parse_sheets(files)))
        .groupBy("ticker")
        .agg(F.sum("amount").alias("traded"))
    )


def _get_latest_quotes(responses: DataFrame, start_date: date) -> DataFrame:
    recent_quotes = clean_fetched_prices(parse_fetched_prices(responses)).filter(
        col("date") >= start_date
    )
    return recent_quotes.groupBy("ticker").agg(latest_quote_agg().alias("new_quote"))


def _filter_latest_day(totals: DataFrame) -> DataFrame:
    """Return each currency's totals for its latest date. That date never decreases, so earlier ones can be dropped."""
    latest = totals.groupBy("currency_code").agg(
        F.max(struct("date", "quotes", "rate_sum")).alias("day")
    )
    return latest.select("currency_code", "day.*")
