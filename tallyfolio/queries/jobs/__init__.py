"""Batch jobs. Each writes to a warehouse at ``output_dir`` and returns the stored result."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.concurrency import run_concurrently
from tallyfolio.operators import fetching
from tallyfolio.operators.staging import Staged, clean_fetched_prices
from tallyfolio.plans import build, load, nightly
from tallyfolio.plans.dashboard import refresh_dashboard
from tallyfolio.plans.incremental import IncrementalSnapshot
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.plans.price_book import PriceBook
from tallyfolio.plans.restatement import copartition_valuations, audit_restatement
from tallyfolio.queries.common import (
    AS_OF,
    AS_OF_AFTER_LOAD,
    open_warehouse,
    read_staged,
)
from tallyfolio.sources.readers import read_table, read_tables
from tallyfolio.sources.responses import parse_fetched_prices
from tallyfolio.sources.schemas import (
    LANDED_TABLES,
    PRICE_RESPONSES,
    RAW_TABLES,
    TRADE_INBOX,
)
from tallyfolio.storage.scratch import scratch_scope
from tallyfolio.storage.warehouse import Build, Warehouse

log = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately when testing restart recovery."""


def extract_load_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inbox and responses into the raw tables; return added and total row counts per table and code."""
    warehouse = _open_warehouse_with_history(spark, data_dir, output_dir)
    return load.summarize_loads(
        warehouse, load.run_load(warehouse, read_tables(spark, data_dir, LANDED_TABLES))
    )


def build_marts_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild and validate all marts, publish them if every check passes, and return the stored snapshot."""
    raw_tables = read_tables(spark, data_dir, RAW_TABLES)
    return build.build_marts(open_warehouse(spark, output_dir), raw_tables, as_of).read(
        "daily_snapshot"
    )


def publish_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Overwrite the six standalone mart tables without validation, and return their row counts."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    return nightly.count_rows(
        build.replace_marts(open_warehouse(spark, output_dir), portfolio)
    )


def gated_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build in dependency order, skip anything downstream of a failed check, and return each relation's status."""
    return build.build_with_quality_gates(
        open_warehouse(spark, output_dir),
        read_tables(spark, data_dir, RAW_TABLES),
        as_of,
    )


def quarantine_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Quarantine rows that would fail a check, publish marts from the valid rows, and return the snapshot."""
    raw_tables = read_tables(spark, data_dir, RAW_TABLES)
    screened_build = build.build_screened(
        open_warehouse(spark, output_dir), raw_tables, as_of
    )
    if not screened_build.is_published:
        raise RuntimeError(
            f"checks failed in spite of screening; see the report in {screened_build.folder.path}"
        )
    return screened_build.read("daily_snapshot")


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF_AFTER_LOAD,
) -> DataFrame:
    """Load pending trades and market data, rebuild and validate every mart, and return the stored snapshot."""
    warehouse = _open_warehouse_with_history(spark, data_dir, output_dir)
    return nightly.run_nightly(
        warehouse, read_tables(spark, data_dir, LANDED_TABLES), as_of
    ).read("daily_snapshot")


def nightly_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF_AFTER_LOAD,
) -> DataFrame:
    """Test recovery: fail the nightly job twice, complete it, rerun it, and return each relation's row count."""
    warehouse_path = _open_warehouse_with_history(spark, data_dir, output_dir).root.path

    def run_attempt(fail_after: str | None = None) -> Build:
        def on_step(step: str) -> None:
            if step == fail_after:
                raise SimulatedFailure(step)

        return nightly.run_nightly(
            Warehouse(spark, warehouse_path),
            read_tables(spark, data_dir, LANDED_TABLES),
            as_of,
            on_step,
        )

    for step in ("trades", "prices"):
        try:
            run_attempt(fail_after=step)
        except SimulatedFailure:
            log.info("stopped after storing %s", step)
    run_attempt()
    return nightly.count_build_rows(Warehouse(spark, warehouse_path), run_attempt())


def restatement_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load pending input, and report the size and cause of each daily value restatement through ``as_of``."""
    warehouse = _open_warehouse_with_history(spark, data_dir, output_dir)
    load.run_load(warehouse, read_tables(spark, data_dir, LANDED_TABLES))
    with scratch_scope(spark):
        old_portfolio = Portfolio.read(spark, data_dir, as_of)
        new_portfolio = Portfolio(spark, Staged.from_raw(warehouse.read_raw()), as_of)
        return audit_restatement(
            warehouse, *copartition_valuations(old_portfolio, new_portfolio)
        )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the four report tables from the daily valuation, and return the summary metrics."""
    portfolio = Portfolio.read(spark, data_dir, as_of)
    warehouse = open_warehouse(spark, output_dir)
    return refresh_dashboard(
        warehouse, portfolio.daily_snapshot(), portfolio.dim_assets(), as_of
    )


def price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched closing prices into a table keyed by ticker and day, and return the full table."""
    staged = read_staged(spark, data_dir)
    price_book = PriceBook(open_warehouse(spark, output_dir))
    fetched_prices = parse_fetched_prices(read_table(spark, data_dir, PRICE_RESPONSES))
    price_updates, _ = run_concurrently(
        spark,
        lambda: fetching.wanted_prices(
            fetched_prices, fetching.compute_net_positions(staged.trades)
        ),
        lambda: price_book.start(staged.prices),
    )
    price_book.merge(clean_fetched_prices(price_updates))
    return price_book.read()


def snapshot_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF_AFTER_LOAD,
    start_as_of: date = AS_OF,
) -> DataFrame:
    """Incrementally merge inbox trades into a stored snapshot, and return the inserted or restated rows."""
    snapshot = IncrementalSnapshot(
        open_warehouse(spark, output_dir), read_tables(spark, data_dir, RAW_TABLES)
    )
    snapshot.start(start_as_of)
    return snapshot.update(read_table(spark, data_dir, TRADE_INBOX), as_of)


def _open_warehouse_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = open_warehouse(spark, output_dir)
    load.import_history(warehouse, read_tables(spark, data_dir, RAW_TABLES))
    return warehouse
