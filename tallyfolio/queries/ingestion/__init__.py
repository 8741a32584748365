"""Queries that ingest landed trade sheets and market data responses, and build the fetch lists."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.analytics.listings import build_listing_history
from tallyfolio.concurrency import run_concurrently
from tallyfolio.functions.frames import union_all
from tallyfolio.operators import fetching
from tallyfolio.operators.staging import clean_fetched_prices
from tallyfolio.queries.common import open_warehouse, read_staged
from tallyfolio.sources import inbox, sheet_sql
from tallyfolio.sources.readers import read_table, read_tables
from tallyfolio.sources.responses import (
    ParsedResponses,
    parse_fetched_metadata,
    parse_fetched_price_history,
    parse_all,
)
from tallyfolio.sources.schemas import (
    FX_RESPONSES,
    METADATA_RESPONSES,
    PRICE_RESPONSES,
    RAW_METADATA,
    RAW_TRADES,
    RESPONSE_TABLES,
    TRADE_INBOX,
)
from tallyfolio.storage.scratch import materialize


def read_trade_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read pending trades from the inbox's CSV sheets. Malformed files and lines are quarantined."""
    lines = _read_sheet_lines(spark, data_dir)
    open_warehouse(spark, output_dir).quarantine("pending_sheets").replace(
        inbox.get_rejected_lines(lines)
    )
    return inbox.get_accepted_trades(lines)


def fetch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that need metadata or a price, and the currencies that need an FX rate."""
    return fetching.build_fetch_lists(materialize(_read_positions(spark, data_dir)))


def all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticker ever traded."""
    return fetching.traded_tickers(_read_positions(spark, data_dir))


def active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that are currently held."""
    return fetching.held_tickers(_read_positions(spark, data_dir))


def active_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign currencies of current holdings."""
    return fetching.held_currencies(_read_positions(spark, data_dir))


def extract_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the latest adjusted close from each response for a held ticker. Invalid responses are quarantined."""
    prices = _extract(
        spark, data_dir, output_dir, PRICE_RESPONSES, fetching.wanted_prices
    )
    return prices.drop("fetched_at")


def extract_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the current name and exchange of each traded ticker. Invalid responses are quarantined."""
    return _extract(
        spark, data_dir, output_dir, METADATA_RESPONSES, fetching.wanted_metadata
    )


def extract_fx_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all fetched FX rates for the currencies of current holdings. Invalid responses are quarantined."""
    return _extract(spark, data_dir, output_dir, FX_RESPONSES, fetching.wanted_rates)


def payload_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected responses with their payloads, and return their IDs and reasons for refetching."""
    quarantine = open_warehouse(spark, output_dir).quarantine("payload_rejects")
    responses = read_tables(spark, data_dir, RESPONSE_TABLES)
    quarantine.replace(
        union_all(
            ParsedResponses.parse(name, df).rejects() for name, df in responses.items()
        )
    )
    return quarantine.read().select("table_name", "response_id", "reason")


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested codes with no valid response, and the reason. A load drops the metadata of such tickers."""
    positions = materialize(_read_positions(spark, data_dir))
    responses = read_tables(spark, data_dir, RESPONSE_TABLES)
    return fetching.find_unanswered_codes(positions, parse_all(responses))


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes missing from the price history, using every element of a response; a load keeps only the first."""
    quotes = clean_fetched_prices(
        parse_fetched_price_history(read_table(spark, data_dir, PRICE_RESPONSES))
    )
    return fetching.find_missing_closes(quotes, read_staged(spark, data_dir).prices)


def metadata_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each asset's name and exchange, with its validity period."""
    table = open_warehouse(spark, output_dir).table("metadata_history")
    table.replace(
        build_listing_history(
            parse_fetched_metadata(read_table(spark, data_dir, METADATA_RESPONSES))
        )
    )
    return table.read()


def scan_raw_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = sheet_sql.LEDGER_HOLDINGS_SQL,
) -> DataFrame:
    """Write the ledger with its sheet headers as column names and run ``statement`` against it as ``ledger_sheet``."""
    table = open_warehouse(spark, output_dir).table(sheet_sql.LEDGER_VIEW)
    table.replace(
        sheet_sql.with_sheet_headings(read_table(spark, data_dir, RAW_TRADES))
    )
    return sheet_sql.query_sheet(table.read(), statement)


def sink_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the ledger, append the inbox's trades without deduplicating, and return the result."""
    table = open_warehouse(spark, output_dir).table(RAW_TRADES)
    table.replace(read_table(spark, data_dir, RAW_TRADES))
    table.append(inbox.get_accepted_trades(_read_sheet_lines(spark, data_dir)))
    return table.read()


def sink_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the metadata table, overwrite it with newly extracted metadata, and return the result."""
    warehouse = open_warehouse(spark, output_dir)
    table = warehouse.table(RAW_METADATA)
    table.replace(read_table(spark, data_dir, RAW_METADATA))
    table.replace(extract_metadata(spark, data_dir, warehouse.root.path))
    return table.read()


def _read_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox.parse_sheets(read_table(spark, data_dir, TRADE_INBOX))


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetching.compute_net_positions(read_staged(spark, data_dir).trades)


def _extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_name: str,
    filter_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    def parse_and_quarantine() -> DataFrame:
        responses = ParsedResponses.parse(
            table_name, read_table(spark, data_dir, table_name)
        ).materialized()
        open_warehouse(spark, output_dir).quarantine(table_name).replace(
            responses.rejects()
        )
        return responses.raw_rows()

    return filter_fn(
        *run_concurrently(
            spark,
            parse_and_quarantine,
            lambda: materialize(_read_positions(spark, data_dir)),
        )
    )
