"""Column profiling with fixed-size sketches, in one pass per table and without shuffling column values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructField

from tallyfolio.functions.frames import union_all
from tallyfolio.functions.sketches import distinct_sketch

# Values in at least 5% of rows must be reported and those below 4% must not be. The sketch's count error is
# under 0.1% of the rows, so a threshold at the midpoint is safe. At most 22 values plus null can reach it.
_FREQUENT_SHARE = 0.045
_TOP_VALUES = 25
_TRACKED_VALUES = 10_000


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column: exact row and null counts, approximate distinct count and frequent string values."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    summaries = array(*map(_summarize_column, df.schema)).alias("summaries")
    column_stats = df.agg(count("*").alias("total_rows"), summaries).select(
        "total_rows", inline("summaries")
    )
    min_count = col("total_rows") * _FREQUENT_SHARE
    frequent_items = F.filter(
        "top", lambda entry: entry["item"].isNotNull() & (entry["count"] >= min_count)
    )
    return column_stats.select(
        lit(name).alias("table_name"),
        "column_name",
        "total_rows",
        "null_rows",
        "distinct_values",
        frequent_items["item"].alias("frequent_values"),
    )


def _summarize_column(column: StructField) -> Column:
    if isinstance(column.dataType, StringType):
        top_k = call_function(
            "approx_top_k", col(column.name), lit(_TOP_VALUES), lit(_TRACKED_VALUES)
        )
    else:
        top_k = array()
    return struct(
        lit(column.name).alias("column_name"),
        count_if(isnull(column.name)).alias("null_rows"),
        hll_sketch_estimate(distinct_sketch(column.name)).alias("distinct_values"),
        top_k.cast("array<struct<item: string, count: long>>").alias("top"),
    )
