"""Many-to-many joins that distribute skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyfolio.operators.lookup import Lookup


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Inner join two DataFrames, splitting each hot key into tiles of about ``tile_rows`` by ``tile_rows``.

    Spark detects skew by byte size, but the cost here is quadratic in a key's row count and becomes a problem well
    below that threshold. Both sides are read twice, and neither may contain duplicate rows.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    tile_counts = keys_df.groupBy(*keys).agg(
        ceil(count_if("is_left") / tile_rows).alias("_rows"),
        ceil(count_if(~col("is_left")) / tile_rows).alias("_columns"),
    )
    hot_keys = Lookup(tile_counts.filter("_rows > 1 OR _columns > 1"), keys)
    tile_keys = [*keys, "_rows", "_columns"]

    def get_bucket_count(axis: str) -> Column:
        # Using more buckets than shuffle partitions would only increase replication of the other side.
        return least(greatest(axis, lit(1)), lit(num_partitions))

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salted_df = hot_keys.join(df).withColumn(
            salt_axis, pmod(xxhash64(*df.columns), get_bucket_count(salt_axis))
        )
        replicated_df = salted_df.withColumn(
            replica_axis, explode(sequence(lit(0), get_bucket_count(replica_axis) - 1))
        )
        # An explicit partition count prevents AQE from coalescing small partitions.
        return replicated_df.repartition(num_partitions, *tile_keys)

    joined_df = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows").hint("merge"), tile_keys
    )
    return joined_df.drop("_rows", "_columns")
