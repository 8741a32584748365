"""Ingest trades from CSV sheets, including incrementally from sheets that stay in use between runs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallyfolio.concurrency import run_concurrently
from tallyfolio.functions.frames import create_small_frame
from tallyfolio.sources import inbox
from tallyfolio.sources.schemas import SCHEMAS, SHEET_READINGS_SCHEMA, TRADE_INBOX
from tallyfolio.storage.folders import Folder
from tallyfolio.storage.scratch import materialize, scratch_scope
from tallyfolio.storage.tables import Table
from tallyfolio.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

StepListener = Callable[[str], None]

_HEADER_PATTERN = r"^[^\n]*\n?"


def log_step(step: str) -> None:
    """Log a completed step. This is the default step listener."""
    log.info("%s stored", step)


@dataclass(frozen=True)
class SheetTables:
    """Target tables for accepted trades, rejected lines and the original inbox files."""

    ledger: Table
    quarantine: Table
    archive: Table

    def store(
        self, files: DataFrame, batch_id: int, on_step: StepListener = log_step
    ) -> None:
        """Append the trades, quarantine the rejected lines, and only then archive the files."""
        if batch_id in self.archive.batches():
            return
        lines = inbox.parse_sheets(files)
        lines = materialize(
            lines.withColumn("line", when(isnotnull("reason"), col("line")))
        )
        run_concurrently(
            files.sparkSession,
            lambda: self.ledger.append(inbox.get_accepted_trades(lines), batch_id),
            lambda: self.quarantine.append(inbox.get_rejected_lines(lines), batch_id),
        )
        on_step("trades")
        self.archive.append(files.dropDuplicates(["file_id"]), batch_id)


class IncrementalSheetReader:
    """Incremental reader for a folder of ``*.csv`` sheets that users keep appending to.

    Each read checkpoints the byte offset of every sheet and records the new lines as a batch.
    Once those are stored, the sheet is rotated: it is moved to ``_archive`` in the same folder, where it is retained,
    and replaced by a header-only file. The move is atomic, so after a failure previously loaded lines can always be
    distinguished from re-entered ones. Lines must not be edited between being read and being rotated out.
    """

    def __init__(self, warehouse: Warehouse, path: str):
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, path)
        self._readings = warehouse.load_log("sheets", SHEET_READINGS_SCHEMA)

    def read(self) -> int:
        """Read the new lines as a batch and return its ID. Batch IDs start at 1."""
        batch_id = self.last_reading() + 1
        archived_ids = [
            (int(name.removesuffix(".csv")),)
            for name in self._archive(batch_id - 1).children()
        ]
        archived = self._readings.read().join(
            create_small_frame(self._spark, archived_ids, "file_id long"), "file_id"
        )
        for sheet in archived.select("path", "header").toLocalIterator():
            self._start_afresh(sheet)
        pending = self._readings.read().join(
            archived.select("path"), "path", "left_anti"
        )
        self._readings.replace(
            pending.unionByName(self._new_lines(pending, batch_id)), batch_id
        )
        return batch_id

    def last_reading(self) -> int:
        return max(self._readings.batches(), default=0)

    def deliveries(self) -> DataFrame:
        """Return inbox rows for everything read from sheets that had not yet been rotated."""
        return self._readings.read().select(SCHEMAS[TRADE_INBOX].names)

    def drain(self, tables: SheetTables, on_step: StepListener = log_step) -> None:
        """Finish storing the last batch, store a new one, and rotate the sheets. Writes use the reader's batch IDs."""

        def store_batch(batch_id: int) -> None:
            batch_df = self._readings.read().filter(col("reading") == batch_id)
            tables.store(batch_df.select(SCHEMAS[TRADE_INBOX].names), batch_id, on_step)

        with scratch_scope(self._spark):
            if last_batch_id := self.last_reading():
                store_batch(last_batch_id)
            store_batch(self.read())
        self.clear()

    def clear(self) -> None:
        """Rotate the sheets, skipping any that have grown since the last read. All ``deliveries`` must be stored first."""
        archive = self._archive(self.last_reading())
        for sheet in _get_latest_sheet_states(self._readings.read()).toLocalIterator():
            (folder, name), archived_name = self._locate(sheet), f"{sheet.file_id}.csv"
            if (
                folder.file_size(name) != sheet.size
                or (archive / archived_name).exists()
            ):
                continue
            (folder / name).move_to(archive.create() / archived_name)
            if archive.file_size(archived_name) == sheet.size:
                self._start_afresh(sheet)
            else:
                (archive / archived_name).move_to(folder / name)

    def _start_afresh(self, sheet: Row) -> None:
        """Recreate the sheet with only its header, unless the file already exists."""
        folder, name = self._locate(sheet)
        if folder.file_size(name) is None:
            folder.create_editable(name, sheet.header)

    def _locate(self, sheet: Row) -> tuple[Folder, str]:
        parent, name = unquote(sheet.path).rsplit("/", 1)
        return Folder(self._spark, parent), name

    def _new_lines(self, pending: DataFrame, batch_id: int) -> DataFrame:
        files = self._spark.read.load(
            self._folder.path,
            "binaryFile",
            pathGlobFilter="*.csv",
            recursiveFileLookup=True,
        )
        files = files.selectExpr(
            "_metadata.file_path AS path", "modificationTime", "content AS bytes"
        )
        checkpoints = _get_latest_sheet_states(pending).selectExpr(
            "path", "size AS seen", "digest AS seen_digest"
        )
        sheets = files.join(checkpoints, "path", "left")
        modified_at = col("modificationTime").cast("timestamp_ntz")
        header = regexp_extract(expr("string(bytes)"), _HEADER_PATTERN, 0)
        is_prefix_unchanged = expr(
            "seen IS NULL OR sha2(substring(bytes, 1, seen), 256) = seen_digest"
        )
        edit_error = raise_error(
            concat(lit("lines that were already loaded have been edited in "), "path")
        )
        start_offset = when(
            is_prefix_unchanged, coalesce("seen", octet_length(header))
        ).otherwise(edit_error)
        return (
            sheets.withColumn("start", start_offset)
            .filter("length(bytes) > start")
            .select(
                xxhash64("path", lit(batch_id)).alias("file_id"),
                convert_timezone(None, lit("UTC"), modified_at).alias("received_at"),
                concat(header, expr("string(substring(bytes, start + 1))")).alias(
                    "content"
                ),
                lit(batch_id).alias("reading"),
                "path",
                header.alias("header"),
                length("bytes").alias("size"),
                sha2("bytes", 256).alias("digest"),
            )
        )

    def _archive(self, batch_id: int) -> Folder:
        return self._folder / "_archive" / f"{batch_id:08d}"


def _get_latest_sheet_states(checkpoints: DataFrame) -> DataFrame:
    """Return the latest checkpointed state of each sheet."""
    latest = F.max(struct("reading", "file_id", "header", "size", "digest")).alias(
        "latest"
    )
    return checkpoints.groupBy("path").agg(latest).select("path", "latest.*")
