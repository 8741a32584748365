"""Idempotent append, replace and upsert on plain Parquet.

Every write goes to a new numbered folder and is committed only once Spark writes its success marker. Readers
never see partial writes, and rewriting a batch number is a no-op. A table supports one writer at a time.

A long-running writer opens its tables with ``held=True``. It then caches each table's listing and deletes batches
that it wrote itself once they have been superseded twice. Nothing else is ever deleted.

Rows are projected and cast to the table's schema. A table without a schema adopts that of its first write,
and cannot be read while it is empty.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyfolio.functions.frames import create_empty_frame
from tallyfolio.storage.folders import SUCCESS_MARKER, Folder

_COMPACTION_FACTOR = 8
_CHANGE_FIELDS = (
    StructField("_deleted", BooleanType()),
    StructField("_batch", LongType()),
)


class _Batch(NamedTuple):
    number: int
    replaces: bool
    folder: Folder


class _BatchFolders:
    def __init__(
        self, folder: Folder, schema: StructType | None = None, held: bool = False
    ):
        self.folder = folder
        self._schema = schema
        self._held = held
        self._listing: dict[int, _Batch] | None = None
        self._removers: dict[int, Callable[[], None]] = {}

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return [entry.number for entry in self._stored()]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _write(self, rows: DataFrame, batch: int | None, mode: str) -> None:
        self._schema = self._schema or rows.schema
        if batch is None:
            batch = self.next_batch()
        elif batch in self.batches():
            return
        if rows.schema.simpleString() != self._schema.simpleString():
            rows = rows.select(
                *(col(field.name).cast(field.dataType) for field in self._schema)
            )
        target = self.folder / f"{batch:08d}-{mode}-{uuid4().hex[:8]}"
        # A failed write leaves the table in an unknown state, so invalidate the cached listing until it succeeds.
        listing, self._listing, cleanup = self._listing, None, target.claim()
        target.write(rows, compact=True)
        if self._held:
            self._listing = {**listing, batch: _Batch(batch, mode == "replace", target)}
            self._removers[batch] = cleanup

    def _replace(self, rows: DataFrame, batch: int | None) -> None:
        self._write(rows, batch, "replace")
        if self._removers:
            # Retain the previous version for retries and in-flight readers.
            current = self._current()
            self._retire_all_but(
                {
                    entry.number
                    for entry in (*current, *self._current(current[0].number))
                }
            )

    def _retire_all_but(self, retained: Collection[int]) -> None:
        for number in self._removers.keys() - retained:
            self._removers.pop(number)()
            self._listing = {
                entry.number: entry
                for entry in self._stored()
                if entry.number != number
            }

    def _stored(self) -> list[_Batch]:
        listing = self._listing if self._held else None
        if listing is None:
            listing = {}
            for name in self.folder.marked_children(SUCCESS_MARKER):
                number, mode, _attempt = name.split("-")
                listing.setdefault(
                    int(number),
                    _Batch(int(number), mode == "replace", self.folder / name),
                )
            self._listing = listing
        return [listing[number] for number in sorted(listing)]

    def _current(self, before: int | None = None) -> list[_Batch]:
        """Return the latest batch that replaced the table and all subsequent batches."""
        committed = [
            batch for batch in self._stored() if before is None or batch.number < before
        ]
        start = max(
            (index for index, batch in enumerate(committed) if batch.replaces),
            default=0,
        )
        return committed[start:]

    def _scan_numbers(self, numbers: Collection[int]) -> DataFrame:
        return self._scan(
            [entry for entry in self._stored() if entry.number in numbers]
        )

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        spark = self.folder.spark
        if batches:
            reader = spark.read.schema(self._schema) if self._schema else spark.read
            return reader.parquet(*(batch.folder.path for batch in batches))
        if self._schema:
            return create_empty_frame(spark, self._schema)
        raise FileNotFoundError(f"nothing has been written to {self.folder.path}")


class Table(_BatchFolders):
    """A table that supports appends and full overwrites."""

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows under the given batch number, which defaults to the next one."""
        self._write(rows, batch, "append")

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows``, superseding all earlier batches."""
        self._replace(rows, batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before a given batch, as needed to retry that batch."""
        return self._scan(self._current(before))

    def read_batch(self, *batches: int) -> DataFrame:
        """Read the rows written by the given batches."""
        return self._scan_numbers(batches)


class Journal(_BatchFolders):
    """An append-only table with tiered compaction, for batches numbered consecutively from 1.

    Every 8th batch compacts the previous seven, every 64th also merges the previous seven compacted batches, and so
    on. Both the number of folders to read and the write amplification grow logarithmically with the batch count.
    """

    def append(self, rows: DataFrame, batch: int) -> None:
        to_compact = [
            number
            for number in _iter_covering_batches(batch - 1)
            if number > batch - _count_covered_batches(batch)
        ]
        self._write(
            rows.unionByName(self._scan_numbers(to_compact)) if to_compact else rows,
            batch,
            "append",
        )
        # Retain the previous snapshot in case this batch is retried.
        self._retire_all_but(
            {*_iter_covering_batches(batch), *_iter_covering_batches(batch - 1)}
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before a given batch."""
        return self._scan_numbers(
            list(_iter_covering_batches((before or self.next_batch()) - 1))
        )


def _count_covered_batches(batch: int) -> int:
    """Return how many batches are compacted into a journal batch, including itself."""
    return (
        1
        if batch % _COMPACTION_FACTOR
        else _COMPACTION_FACTOR * _count_covered_batches(batch // _COMPACTION_FACTOR)
    )


def _iter_covering_batches(batch: int) -> Iterator[int]:
    """Yield the journal batches that together contain all rows up to and including ``batch``."""
    while batch > 0:
        yield batch
        batch -= _count_covered_batches(batch)


class KeyedTable(_BatchFolders):
    """A merge-on-read table with one row per key. A merge writes only the changed rows.

    Once ``compact_after`` batches have accumulated, the next merge compacts them into one. Keys must not be null.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        schema: StructType | None = None,
        held: bool = False,
        compact_after: int = 32,
    ):
        super().__init__(
            folder, schema and StructType([*schema, *_CHANGE_FIELDS]), held
        )
        self.keys = list(keys)
        self.compact_after = compact_after

    def merge(
        self,
        upserts: DataFrame,
        batch: int | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key and delete the keys in ``deletes``. Each key may appear only once."""
        batch = self.next_batch() if batch is None else batch
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", lit(batch).cast("long"))
        current = self._current(batch)
        if len(current) < self.compact_after:
            self._write(changes, batch, "append")
        else:
            self._replace(self._overlay(self._resolve(current), changes), batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each non-deleted key, optionally from the snapshot before a given batch."""
        return self._resolve(self._current(before)).drop("_deleted", "_batch")

    def _resolve(self, batches: Sequence[_Batch]) -> DataFrame:
        base = self._scan(batches[:1])
        if len(batches) <= 1:
            return base.filter("NOT _deleted")
        latest = max_by(struct(*base.columns), "_batch").alias("latest")
        return self._overlay(
            base,
            self._scan(batches[1:]).groupBy(self.keys).agg(latest).select("latest.*"),
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return changes.unionByName(base.join(changes, self.keys, "left_anti")).filter(
            "NOT _deleted"
        )
