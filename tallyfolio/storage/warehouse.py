"""The warehouse folder layout shared by all jobs.

raw/NAME           the four raw tables
archive/NAME       processed input
quarantine/NAME    rejected input, with the rejection reason
loads/NAME         the input and completion status of each load
builds/NUMBER-ID   one complete set of marts with its check results; daily marts are partitioned by month
tables/NAME        reports and other standalone tables
checkpoints/NAME   offsets and state of a streaming job
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallyfolio.functions.dates import date_id, month_id
from tallyfolio.functions.frames import create_empty_frame
from tallyfolio.functions.partitions import estimate_task_count
from tallyfolio.sources.schemas import RAW_TABLES, SCHEMAS
from tallyfolio.storage.folders import Folder
from tallyfolio.storage.tables import Journal, KeyedTable, Table

_PUBLISHED = "_PUBLISHED"
_FAILED = "_FAILED"
_MONTH_COLUMN = "month_id"
_ROWS_PER_FILE = 250_000
_MIN_WRITERS = 3


@dataclass(frozen=True)
class Build:
    """A set of tables committed together. None is visible to other readers until ``seal`` is called."""

    folder: Folder

    def store(self, name: str, df: DataFrame) -> DataFrame:
        return (self.folder / name).store(df, compact=True)

    def store_by_month(
        self, name: str, df: DataFrame, rows_per_day: int, row_count: int = 0
    ) -> DataFrame:
        """Write a table partitioned by the month of ``date_id``, without a shuffle.

        Every task writes one file per month, so the input is coalesced to avoid small files.
        Each task also sorts by month, so if ``row_count`` is given, enough tasks are kept to sort in memory.
        """
        folder = self.folder / name
        num_tasks = max(31 * rows_per_day // _ROWS_PER_FILE + 1, _MIN_WRITERS)
        num_tasks = max(num_tasks, estimate_task_count(folder.spark, row_count))
        with_month = df.withColumn(_MONTH_COLUMN, expr("int(date_id div 100)"))
        measure_columns = [column for column, dtype in df.dtypes if dtype == "double"]
        folder.write(
            with_month.coalesce(num_tasks),
            partition_by=_MONTH_COLUMN,
            compact=True,
            plain=measure_columns,
        )
        if not any(child.startswith(_MONTH_COLUMN) for child in folder.children()):
            # An empty DataFrame produces no data files, so write an empty partition to preserve the schema.
            (folder / f"{_MONTH_COLUMN}=0").write(
                create_empty_frame(folder.spark, df.schema)
            )
        return folder.read(df.schema).drop(_MONTH_COLUMN)

    def read(self, name: str) -> DataFrame:
        return (self.folder / name).read().drop(_MONTH_COLUMN)

    def read_days(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a month-partitioned table, using partition pruning."""
        partition_filter = col(_MONTH_COLUMN).between(
            month_id(lit(start_date)), month_id(lit(end_date))
        )
        date_filter = col("date_id").between(
            date_id(lit(start_date)), date_id(lit(end_date))
        )
        return (
            (self.folder / name)
            .read()
            .filter(partition_filter & date_filter)
            .drop(_MONTH_COLUMN)
        )

    def seal(self, publish: bool) -> None:
        """Mark the build as published or failed. Failed builds are kept for inspection."""
        self.folder.mark(_PUBLISHED if publish else _FAILED)

    @property
    def is_published(self) -> bool:
        return (self.folder / _PUBLISHED).exists()

    def record_basis(self, fingerprint: str) -> None:
        """Record the build's input fingerprint, so that a later run can check whether it is up to date."""
        self.folder.mark(f"_BASIS-{fingerprint}")

    def has_basis(self, fingerprint: str) -> bool:
        return (self.folder / f"_BASIS-{fingerprint}").exists()


class Warehouse:
    """The persisted state of one portfolio, under a single root folder."""

    def __init__(self, spark: SparkSession, root: str, held: bool = False):
        self.spark = spark
        self.root = Folder(spark, root)
        self._held = held

    def held(self) -> Warehouse:
        """Return a view of this warehouse for a long-running job that opens each table once and reuses it."""
        return Warehouse(self.spark, self.root.path, held=True)

    def raw(self, name: str) -> Table:
        return Table(self.root / "raw" / name, SCHEMAS[name])

    def read_raw(self) -> dict[str, DataFrame]:
        return {name: self.raw(name).read() for name in RAW_TABLES}

    def archive(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.root / "archive" / name, schema, self._held)

    def quarantine(self, name: str) -> Table:
        return Table(self.root / "quarantine" / name, held=self._held)

    def load_log(self, name: str, schema: StructType) -> Table:
        return Table(self.root / "loads" / name, schema)

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.root / "tables" / name, schema, self._held)

    def journal(self, name: str, schema: StructType) -> Journal:
        return Journal(self.root / "tables" / name, schema, self._held)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: StructType | None = None
    ) -> KeyedTable:
        return KeyedTable(self.root / "tables" / name, keys, schema, self._held)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return (self.root / "checkpoints" / job_name).path

    def new_build(self) -> Build:
        build_names = self._sealed(_PUBLISHED, _FAILED)
        number = int(build_names[-1].split("-")[0]) + 1 if build_names else 0
        return self._build(f"{number:08d}-{uuid4().hex[:8]}")

    def published_build(self) -> Build | None:
        """Return the latest build that passed its checks."""
        return self._newest(_PUBLISHED)

    def latest_build(self) -> Build | None:
        """Return the latest completed build, whether or not it passed its checks."""
        return self._newest(_PUBLISHED, _FAILED)

    def _newest(self, *markers: str) -> Build | None:
        build_names = self._sealed(*markers)
        return self._build(build_names[-1]) if build_names else None

    def _sealed(self, *markers: str) -> list[str]:
        return sorted(
            name
            for marker in markers
            for name in (self.root / "builds").marked_children(marker)
        )

    def _build(self, name: str) -> Build:
        return Build(self.root / "builds" / name)
