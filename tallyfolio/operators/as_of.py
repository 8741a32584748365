"""Backward as-of join whose lookup table scales with the number of observations, not with their date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyfolio.operators.lookup import Lookup


class AsOfLookup:
    """Stores observations as a date-sorted array per key. Expects one row per key and ``date``."""

    def __init__(self, observations: DataFrame, key: str):
        values = struct(
            "date",
            *(name for name in observations.columns if name not in (key, "date"))
        )
        self.series = Lookup(
            observations.groupBy(key).agg(
                sort_array(collect_list(values)).alias("_all")
            ),
            [key],
        )
        self._longest = self.series.table.agg(F.max(size("_all"))).first()[0] or 0

    def join(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct with the latest observation on or before each row's ``date``, or null if there is none.

        The binary search is unrolled, so it runs in generated code and never copies an array.
        """
        joined = self.series.join(df).withColumn("_last", lit(-1))
        for bit in reversed(range(self._longest.bit_length())):
            probe_idx = col("_last") + (1 << bit)
            is_on_or_before = get("_all", probe_idx)["date"] <= col("date")
            joined = joined.withColumn(
                "_last", when(is_on_or_before, probe_idx).otherwise(col("_last"))
            )
        return joined.withColumn(output_col, get("_all", col("_last"))).drop(
            "_all", "_last"
        )
