"""Size shuffle partitions by row count, so that memory per task stays constant as the input grows.

Spark sizes tasks by compressed bytes. That is a poor estimate for tables that compress to a few bytes per row, and
ignores rows that are generated after the shuffle.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

# Session config key and its default value.
ROWS_PER_TASK = "spark.tallyfolio.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort or group the rows in memory. If more than one, use at least one per core."""
    num_tasks = ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def spread(df: DataFrame, row_count: int, *keys: Column | str) -> DataFrame:
    """Repartition by key into enough partitions for ``row_count`` rows. Skip the shuffle if they fit in one task.

    A downstream window or aggregation on these keys needs no further shuffle. There is no map-side aggregation
    before this shuffle, so it suits keys with few rows each.
    """
    num_partitions = estimate_task_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df
