"""Read input tables with their declared schemas. Table NAME is the file or directory ``NAME.parquet``."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.functions.frames import LazyFrames, create_empty_frame
from tallyfolio.sources.schemas import SCHEMAS
from tallyfolio.storage.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if the table does not exist."""
    table_exists = Folder(spark, table_path(data_dir, name)).exists()
    return (
        read_table(spark, data_dir, name)
        if table_exists
        else create_empty_frame(spark, SCHEMAS[name])
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Mapping[str, DataFrame]:
    """Return tables keyed by name. Each is read lazily, so only those that a query uses have to exist."""
    return LazyFrames(
        {name: partial(read_table, spark, data_dir, name) for name in names}
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table's directory as a file stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, name))
