"""Backfill a streaming job by replaying stored tables into a landing folder in several batches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyfolio.concurrency import run_for_each, run_concurrently
from tallyfolio.sources.readers import read_table, stream_table, table_path
from tallyfolio.storage.folders import Folder
from tallyfolio.storage.scratch import new_scratch_folder
from tallyfolio.streaming.jobs import StreamJob


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job_factory: Callable[[Mapping[str, DataFrame]], StreamJob],
    num_batches: int = 3,
) -> DataFrame:
    """Run a job over all rows of the named tables and return its final output.

    ``job_factory`` receives a stream for each table. Rows are hashed into batches in no particular order.
    The job stops after each batch and restarts from its checkpoint for the next.
    """
    scratch = new_scratch_folder(spark)
    staging = scratch / "waiting"
    landing = scratch / "landing"
    landing_folders = {
        name: Folder(spark, table_path(landing.path, name)).create() for name in tables
    }

    def stage_batches(name: str) -> None:
        bucket = pmod(xxhash64("_metadata.row_index"), lit(num_batches))
        df = read_table(spark, data_dir, name)
        # One pass per batch avoids buffering rows; a single partitioned write would sort every split in memory.
        for batch in range(num_batches):
            if not (batch_df := df.filter(bucket == batch)).isEmpty():
                (staging / name / str(batch)).write(batch_df)

    job, _ = run_concurrently(
        spark,
        lambda: job_factory(
            {name: stream_table(spark, landing.path, name) for name in tables}
        ),
        lambda: run_for_each(spark, stage_batches, tables),
    )
    for batch in range(num_batches):
        for name in tables:
            batch_folder = staging / name / str(batch)
            if batch_folder.exists():
                batch_folder.move_to(landing_folders[name] / str(batch))
        job.catch_up()
    return job.result()
