"""Small general-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, first, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class LazyFrames(Mapping[str, DataFrame]):
    """Thread-safe mapping of DataFrames, each built once on first access, which may list files or run a Spark job."""

    def __init__(self, definitions: Mapping[str, Callable[[], DataFrame]]):
        self._definitions = {
            name: cache(factory) for name, factory in definitions.items()
        }
        self._locks = {name: Lock() for name in definitions}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._definitions[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._definitions

    def __iter__(self) -> Iterator[str]:
        return iter(self._definitions)

    def __len__(self) -> int:
        return len(self._definitions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to compute, evaluating each once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, so a parser would run
    several times per row. Wrapping the expressions in a generator prevents this.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def filter_unique_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep only the rows whose key occurs exactly once."""
    value_aggs = [first(name).alias(name) for name in rows.columns if name != key]
    return (
        rows.groupBy(key)
        .agg(count("*").alias("_rows"), *value_aggs)
        .where("_rows = 1")
        .drop("_rows")
    )


def create_empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins against it are optimised away."""
    return create_small_frame(spark, [], schema).limit(0)


def create_small_frame(
    spark: SparkSession, records: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
