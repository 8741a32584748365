"""Registry of streaming jobs, with each job's source tables and the historical data that initializes it."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyfolio.operators.staging import Staged
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.sources.schemas import (
    FX_RESPONSES,
    PRICE_RESPONSES,
    RAW_RATES,
    RAW_TRADES,
    RESPONSE_TABLES,
    TRADE_INBOX,
)
from tallyfolio.storage.warehouse import Warehouse
from tallyfolio.streaming import live_valuation, market_data, trades
from tallyfolio.streaming.jobs import StreamJob
from tallyfolio.streaming.quote_matching import match_trades_to_quotes


class JobInputs(NamedTuple):
    """A job's source streams, the raw tables loaded through ``as_of``, and the warehouse it writes to."""

    streams: Mapping[str, DataFrame]
    raw: Mapping[str, DataFrame]
    as_of: date
    warehouse: Warehouse


class JobDefinition(NamedTuple):
    """A job's streaming source tables and its factory function."""

    follows: Sequence[str]
    create: Callable[[JobInputs], StreamJob]


def _build_ledger_job(given: JobInputs) -> StreamJob:
    return trades.ingest_trades(given.streams[TRADE_INBOX], given.warehouse)


def _build_positions_job(given: JobInputs) -> StreamJob:
    return trades.maintain_positions(given.streams[RAW_TRADES], given.warehouse)


def _build_converted_trades_job(given: JobInputs) -> StreamJob:
    return trades.convert_trades(
        given.streams[RAW_TRADES], Staged.from_raw(given.raw).rates, given.warehouse
    )


def _build_trade_quote_matches_job(given: JobInputs) -> StreamJob:
    return match_trades_to_quotes(
        given.streams[TRADE_INBOX], given.streams[PRICE_RESPONSES], given.warehouse
    )


def _build_latest_prices_job(given: JobInputs) -> StreamJob:
    return market_data.maintain_latest_prices(
        given.streams[PRICE_RESPONSES], given.warehouse
    )


def _build_new_prices_job(given: JobInputs) -> StreamJob:
    known_prices = Staged.from_raw(given.raw).prices
    return market_data.append_new_prices(
        given.streams[PRICE_RESPONSES], known_prices, given.warehouse
    )


def _build_daily_rates_job(given: JobInputs) -> StreamJob:
    return market_data.maintain_daily_rates(
        given.streams[FX_RESPONSES], given.raw[RAW_RATES], given.warehouse
    )


def _build_fetch_health_job(given: JobInputs) -> StreamJob:
    return market_data.monitor_fetch_health(given.streams, given.warehouse)


def _build_live_valuation_job(given: JobInputs) -> StreamJob:
    closing = Portfolio(
        given.warehouse.spark, Staged.from_raw(given.raw), given.as_of
    ).closing_valuation()
    return live_valuation.build_valuation_job(
        given.streams, closing, given.raw[RAW_RATES], given.as_of, given.warehouse
    )


STREAM_JOBS = {
    "ledger": JobDefinition([TRADE_INBOX], _build_ledger_job),
    "positions": JobDefinition([RAW_TRADES], _build_positions_job),
    "converted_trades": JobDefinition([RAW_TRADES], _build_converted_trades_job),
    "trade_quote_matches": JobDefinition(
        [TRADE_INBOX, PRICE_RESPONSES], _build_trade_quote_matches_job
    ),
    "latest_prices": JobDefinition([PRICE_RESPONSES], _build_latest_prices_job),
    "new_prices": JobDefinition([PRICE_RESPONSES], _build_new_prices_job),
    "daily_rates": JobDefinition([FX_RESPONSES], _build_daily_rates_job),
    "fetch_health": JobDefinition(RESPONSE_TABLES, _build_fetch_health_job),
    "live_valuation": JobDefinition(live_valuation.INPUTS, _build_live_valuation_job),
}
