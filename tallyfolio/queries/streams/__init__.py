"""Streaming jobs, each backfilled from stored tables in several batches with a restart after every batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.queries.common import AS_OF, open_warehouse
from tallyfolio.sources.readers import read_tables
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.streaming.catalog import STREAM_JOBS, JobInputs
from tallyfolio.streaming.jobs import StreamJob
from tallyfolio.streaming.replay import replay


def ingest_trades_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each inbox file exactly once as it arrives, and return the resulting ledger."""
    return _run_backfill(spark, data_dir, "ledger")


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's position and net cost as trades arrive."""
    return _run_backfill(spark, data_dir, "positions")


def stream_trades_at_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming trades at the latest stored FX rate on or before the trade date."""
    return _run_backfill(spark, data_dir, "converted_trades")


def stream_trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming trade to that day's closing price once it arrives the following night."""
    return _run_backfill(spark, data_dir, "trade_quote_matches")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price per ticker, handling out-of-order responses."""
    return _run_backfill(spark, data_dir, "latest_prices")


def stream_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming prices, dropping retries, weekend duplicates and quotes already loaded."""
    return _run_backfill(spark, data_dir, "new_prices")


def stream_fx_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each currency's daily mean FX rate, starting from the loaded history."""
    return _run_backfill(spark, data_dir, "daily_rates")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of price, metadata and FX requests in ten-minute windows."""
    return _run_backfill(spark, data_dir, "fetch_health")


def stream_live_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each holding's value between batch builds as trades, prices and FX rates arrive."""
    return _run_backfill(spark, data_dir, "live_valuation")


def _run_backfill(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    source_tables, create_job = STREAM_JOBS[job_name]

    def define_job(streams: Mapping[str, DataFrame]) -> StreamJob:
        return create_job(
            JobInputs(
                streams,
                read_tables(spark, data_dir, RAW_TABLES),
                AS_OF,
                open_warehouse(spark, None),
            )
        )

    return replay(spark, data_dir, source_tables, define_job)
