"""Shared utilities for streaming jobs.

Late data must never be dropped, so no job sets a watermark. State that grows with the number of keys
is kept in Spark's state store. State that grows with every input row is kept in journals, which are
compacted into a few folders. Each batch reads only the ids or the dates it needs from them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from tallyfolio.concurrency import run_concurrently
from tallyfolio.functions.frames import union_all
from tallyfolio.sources.inbox import get_pending_files
from tallyfolio.sources.schemas import SCHEMAS
from tallyfolio.storage.scratch import scratch_scope
from tallyfolio.storage.tables import KeyedTable
from tallyfolio.storage.warehouse import Warehouse

# The table batch that holds a job's initial state. Micro-batch numbers start right after it.
INITIAL_STATE_BATCH_ID = 0

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, ready to start. It resumes from its checkpoint; ``result`` reads its output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query with a trigger interval such as ``"1 minute"``."""
        return self.writer.trigger(processingTime=interval).start()


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its batch number.

    After a failure, Spark retries a batch under the same number, and a table commits each number only once.
    Together these give exactly-once writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, INITIAL_STATE_BATCH_ID + 1 + batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", warehouse.checkpoint(name)
    )
    return writer.foreachBatch(process_batch)


def merge_updates(table: KeyedTable, updates: DataFrame, batch: int) -> None:
    """Upsert the output of a stateful operator. A retried batch is still evaluated to restore the operator's state."""
    if batch in table.batches():
        updates.write.format("noop").mode("append").save()
    else:
        table.merge(updates, batch)


def build_upsert_job(
    aggregate: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that keeps a table in sync with a streaming aggregate, upserting only the changed groups."""
    table = warehouse.held().keyed_table(name, keys, aggregate.schema)
    writer = for_each_batch(
        aggregate,
        warehouse,
        name,
        lambda df, batch: merge_updates(table, df, batch),
        "update",
    )
    return StreamJob(writer, table.read)


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams, tagged by source, so that they share micro-batches and a checkpoint."""
    return union_all(
        stream.withColumn("source", lit(name)) for name, stream in streams.items()
    )


def demultiplex_table(multiplexed: DataFrame, name: str) -> DataFrame:
    """Extract one source table's rows from a micro-batch of ``multiplex_streams``."""
    return multiplexed.filter(col("source") == name).select(SCHEMAS[name].names)


class SeenFiles:
    """Tracks the inbox file ids a job has received, to deduplicate files across batches."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._ids = warehouse.journal(
            f"{name}_seen_files", StructType().add("file_id", LongType())
        )

    def first_deliveries(self, files: DataFrame, batch: int) -> DataFrame:
        """Return the files not seen in any earlier batch, and record them as seen."""
        seen_ids = self._ids.read(before=batch)
        pending, _ = run_concurrently(
            files.sparkSession,
            lambda: get_pending_files(files, seen_ids),
            lambda: self._ids.append(files.select("file_id"), batch),
        )
        return pending
