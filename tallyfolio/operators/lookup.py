"""Skew-resistant many-to-one joins using broadcasting or key salting."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyfolio.storage.scratch import materialize, materialize_with_metrics

# Spark session config keys and their defaults.
BROADCAST_BYTES = "spark.tallyfolio.lookup.broadcastBytes"
ROWS_PER_SALT = "spark.tallyfolio.lookup.rowsPerSalt"
_DEFAULTS = {BROADCAST_BYTES: 128 * 1024 * 1024, ROWS_PER_SALT: 2_000_000}

# When sampling for hot keys, the expected number of sampled rows for a key that fills one salt bucket.
_SAMPLED_ROWS_PER_SALT = 200
# Only the hottest keys are salted. Any other key holds less than 1/100,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 100_000
_FIELD_BYTES = 16


class Lookup:
    """A lookup table with one row per key, materialized and measured once for reuse across joins.

    The table is broadcast if its estimated size is within the threshold. Otherwise both sides are shuffled, with
    hot keys salted in proportion to their row counts. ``broadcast=False`` forces a shuffle regardless of size.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], broadcast: bool = True):
        self.keys = list(keys)
        if broadcast:
            self.table, metrics = materialize_with_metrics(
                table, size=F.sum(_estimate_row_bytes(table)), count=count("*")
            )
            self.size_bytes = metrics["size"] or 0
            self.row_count = metrics["count"]
        else:
            self.table = materialize(table)
            self.size_bytes = math.inf

    @cached_property
    def row_count(self) -> int:
        """The table's row count, computed lazily unless it was collected during materialization."""
        return self.table.count()

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        columns: Sequence[str] | None = None,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table, selecting the given lookup columns (all by default).

        Pass ``key_counts``, the join keys of ``df`` with their row ``count``, to skip the scan that detects hot keys.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot do a {how} join")
        lookup_df = (
            self.table if columns is None else self.table.select(*self.keys, *columns)
        )
        if self.size_bytes <= self._setting(BROADCAST_BYTES):
            return df.join(F.broadcast(lookup_df), self.keys, how)
        return self._salted_join(
            df, lookup_df, how, F.broadcast(self._hot_keys(df, key_counts))
        )

    def _salted_join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, hot_keys: DataFrame
    ) -> DataFrame:
        num_salts = coalesce("_salts", lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = side_df.withColumn("_key", xxhash64(*self.keys)).join(
                hot_keys, "_key", "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

        # The partition ID distributes duplicate rows, and the column hash distributes a large partition.
        # Neither depends on row order, so the salt is deterministic across task retries.
        hashable_columns = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salted_df = add_salt(
            df, pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
        )
        replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self, df: DataFrame, key_counts: DataFrame | None) -> DataFrame:
        """Return each hot key's hash and salt count, materialized so both join sides see the same result.

        The counts affect only partitioning, not the join result, so a sampled estimate is sufficient.
        """
        rows_per_salt = self._setting(ROWS_PER_SALT)
        if key_counts is None:
            fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
            key_counts = df.select(*self.keys, lit(1 / fraction).alias("count")).sample(
                fraction, seed=0
            )
        num_salts = ceil(F.sum("count") / rows_per_salt).cast("int").alias("_salts")
        hot_keys = (
            key_counts.groupBy(xxhash64(*self.keys).alias("_key"))
            .agg(num_salts)
            .filter("_salts > 1")
        )
        return materialize(hot_keys.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS))

    def _setting(self, name: str) -> int:
        return int(self.table.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a hash table."""
    return _estimate_value_bytes(struct(*df.columns), df.schema)


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    fixed_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return fixed_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            fixed_bytes,
        )
    if isinstance(dtype, ArrayType):
        total_bytes = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(total_bytes, fixed_bytes)
    return fixed_bytes
