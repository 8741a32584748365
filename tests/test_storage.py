"""Tests for table storage: batch writes are atomic and idempotent, and writers delete only their own files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from tallyfolio.concurrency import run_concurrently
from tallyfolio.storage.folders import Folder
from tallyfolio.storage.scratch import materialize, scratch_scope, get_shared_root
from tallyfolio.storage.tables import Journal, KeyedTable, Table
from tests.support import collect_sorted_rows


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table"))


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "id")]


def test_batch_append_is_idempotent(spark, folder):
    for _ in range(2):
        Table(folder).append(spark.range(2), batch=5)
    table = Table(folder)
    table.append(spark.range(1))
    assert table.batches() == [5, 6]
    assert (ids(table.read()), ids(table.read(before=6)), ids(table.read_batch(6))) == (
        [0, 0, 1],
        [0, 1],
        [0],
    )


def test_replace_supersedes_earlier_batches_without_affecting_existing_readers(
    spark, folder
):
    table = Table(folder)
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert (ids(table.read()), ids(snapshot_df)) == ([0, 10, 11], [0, 1])
    table.replace(spark.range(0))
    assert ids(Table(folder).read()) == []


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, folder):
    table = Table(folder, StructType.fromDDL("id long"))
    writer_without_marker = spark.range(7).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet((folder / "00000000-append-died").path)
    assert ids(table.read()) == []
    table.append(spark.range(3), batch=0)
    assert ids(table.read()) == [0, 1, 2]


def test_rows_are_conformed_to_declared_schema(spark, folder):
    table = Table(folder, StructType.fromDDL("price string, id long"))
    table.append(spark.range(1).selectExpr("id", "'dropped' AS note", "2.5d AS price"))
    assert collect_sorted_rows(table.read()) == [("2.5", 0)]


def test_reading_empty_table_without_schema_raises(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


@pytest.mark.parametrize("compact_after", [2, 32])
def test_merge_applies_upserts_and_deletes_by_key(spark, folder, compact_after):
    expected = {}
    merges = [
        (range(4), []),
        (range(2, 6), [0]),
        (range(0), [3, 9]),
        (range(1), [5]),
        (range(3, 5), []),
    ]
    for value, (upsert_ids, delete_ids) in enumerate(merges):
        table = KeyedTable(folder, ["id"], compact_after=compact_after)
        upserts_df = spark.range(upsert_ids.start, upsert_ids.stop).selectExpr(
            "id", f"{value} AS value"
        )
        deletes_df = spark.range(10).filter(
            f"id IN ({', '.join(map(str, [-1, *delete_ids]))})"
        )
        table.merge(upserts_df, deletes=deletes_df)
        expected = {
            key: old_value
            for key, old_value in expected.items()
            if key not in delete_ids
        } | dict.fromkeys(upsert_ids, value)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_held_table_expires_only_its_own_versions(spark, folder):
    Table(folder).replace(spark.range(1))
    held_table = Table(folder, held=True)
    for row_count in range(2, 7):
        held_table.replace(spark.range(row_count))
    assert held_table.batches() == Table(folder).batches() == [0, 4, 5]
    assert (len(ids(held_table.read())), len(ids(held_table.read(before=5)))) == (6, 5)


def test_journal_compacts_batches_and_allows_replay_of_last_batch(spark, folder):
    schema = StructType.fromDDL("id long")
    journal = Journal(folder, schema, held=True)
    for batch_id in range(1, 19):
        for _ in range(2):
            journal.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        if batch_id in (1, 8, 9, 16):
            assert ids(journal.read(before=batch_id)) == list(range(1, batch_id))
    assert Journal(folder, schema).batches() == [8, 16, 17, 18]
    assert ids(Journal(folder, schema).read()) == list(range(1, 19))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    root = Path(urlparse(get_shared_root(spark).path).path)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(root) for file in files
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        assert ids(scoped_df) == [0, 1]
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert ids(unscoped_df) == ids(materialize(spark.range(3))) == [0, 1, 2]


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_root(configured_session).path == "hdfs:///shared"


def test_existing_folder_cannot_be_claimed_as_temporary(folder):
    with pytest.raises(FileExistsError):
        folder.create().create_temporary()
    with pytest.raises(FileExistsError):
        folder.claim()
