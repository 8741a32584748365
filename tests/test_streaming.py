"""Tests that streaming jobs recover from a crash between writing and committing a batch. All input is synthetic."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfolio.queries.common import AS_OF
from tallyfolio.sources.readers import read_tables, stream_table, table_path
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.storage.folders import Folder
from tallyfolio.storage.warehouse import Warehouse
from tallyfolio.streaming.catalog import STREAM_JOBS, JobInputs
from tallyfolio.streaming.jobs import StreamJob
from tallyfolio.streaming.trades import ingest_trades
from tests.samples import (
    SMALL_AS_OF,
    SMALL_PORTFOLIO,
    generate_dirty_tables,
    make_sheet_csv,
)
from tests.support import (
    assert_same_rows,
    crashing_after_write,
    collect_sorted_rows,
    run_reference_sql,
    write_table,
)

# Maps each job to the reference SQL query that defines its expected final state.
FINAL_STATES = {
    "ledger": "ingest_trades_once",
    "positions": "stream_positions",
    "converted_trades": "stream_trades_at_fx",
    "trade_quote_matches": "stream_trade_quote_match",
    "latest_prices": "stream_latest_prices",
    "new_prices": "stream_new_prices",
    "daily_rates": "stream_fx_daily_mean",
    "fetch_health": "stream_fetch_health",
    "live_valuation": "stream_live_valuation",
}


def write_landing_file(
    landing_dir: Path, table: str, file_stem: str, rows: list[tuple]
) -> None:
    write_table(
        Path(table_path(str(landing_dir), table)) / f"{file_stem}.parquet", table, rows
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_replayed_batch_is_applied_exactly_once(
    spark, tables, warehouse, tmp_path, name
):
    rows_by_table, (source_tables, create_job) = (
        generate_dirty_tables(seed=1),
        STREAM_JOBS[name],
    )
    folder = tables(**rows_by_table)

    def write_input_half(half: int) -> None:
        for table in source_tables:
            write_landing_file(
                tmp_path, table, f"half-{half}", rows_by_table[table][half::2]
            )

    def build_new_job() -> StreamJob:
        streams = {
            table: stream_table(spark, str(tmp_path), table) for table in source_tables
        }
        raw_tables = read_tables(spark, folder, RAW_TABLES)
        return create_job(
            JobInputs(streams, raw_tables, AS_OF, Warehouse(spark, warehouse.root.path))
        )

    write_input_half(0)
    failing_job = build_new_job()
    with crashing_after_write(f"tables/{name}/"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        failing_job.catch_up()
    write_input_half(1)
    restarted_job = build_new_job()
    restarted_job.catch_up()
    restarted_job.catch_up()
    assert_same_rows(
        restarted_job.result(), run_reference_sql(folder, FINAL_STATES[name])
    )


def test_running_job_ingests_late_files_once_and_archives_them(
    spark, warehouse, tmp_path
):
    first_file = (
        1,
        datetime(2026, 1, 30),
        make_sheet_csv("d,A,1,C,1", "d,A,1,C,1", "torn line"),
    )
    late_file = (2, datetime(2001, 1, 1), make_sheet_csv("d,A,1,C,1"))
    write_landing_file(tmp_path, "trade_inbox", "first", [first_file, first_file])
    write_landing_file(tmp_path, "trade_inbox", "second", [first_file, late_file])
    job = ingest_trades(
        stream_table(spark, str(tmp_path), "trade_inbox", max_files=1), warehouse
    )
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("ledger").batches() == [1, 2]
    assert collect_sorted_rows(job.result(), "file_id", "line_no") == [
        (1, 2),
        (1, 3),
        (2, 2),
    ]
    assert collect_sorted_rows(warehouse.archive("ledger").read()) == [
        first_file,
        late_file,
    ]
    assert collect_sorted_rows(warehouse.quarantine("ledger").read()) == [
        (1, 4, "torn line", "bad_fields")
    ]


def test_live_valuation_listings_and_writes_stay_bounded_across_batches(
    spark, tables, warehouse, tmp_path
):
    source_tables, create_job = STREAM_JOBS["live_valuation"]
    for table in source_tables[1:]:
        write_landing_file(tmp_path, table, "nothing", [])
    for file_id in range(10):
        write_landing_file(
            tmp_path,
            "trade_inbox",
            str(file_id),
            [
                (
                    file_id,
                    datetime(2026, 5, 6),
                    make_sheet_csv("2026-05-06,BBB,50,EUR,1"),
                )
            ],
        )
    streams = {
        table: stream_table(spark, str(tmp_path), table, max_files=1)
        for table in source_tables
    }
    job = create_job(
        JobInputs(
            streams,
            read_tables(spark, tables(**SMALL_PORTFOLIO), RAW_TABLES),
            SMALL_AS_OF,
            warehouse,
        )
    )
    with mock.patch.object(
        Folder, "marked_children", autospec=True, side_effect=Folder.marked_children
    ) as listing_spy:
        job.catch_up()

    tables_dir = Path(warehouse.root.path) / "tables"
    assert listing_spy.call_count == 1
    assert [
        pq.read_table(batch_dir).num_rows
        for batch_dir in sorted(tables_dir.glob("live_valuation/*"))
    ] == [3] + [1] * 10
    assert [
        len(list(tables_dir.glob(f"live_valuation_{name}/*")))
        for name in ("rates", "seen_files")
    ] == [2, 3]
    assert collect_sorted_rows(job.result(), "ticker", "value_base") == [
        ("AAA", 468.75),
        ("BBB", 660),
        ("CCC", 0),
    ]
