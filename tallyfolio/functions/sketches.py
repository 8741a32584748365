"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first, because the sketch does not support doubles and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)
