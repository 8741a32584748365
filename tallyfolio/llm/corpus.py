"""Helpers for reading, keying and filtering corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyfolio.operators.lookup import Lookup
from tallyfolio.sources.readers import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def select_texts(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id, cast to long, and ``text``, with nulls replaced by empty strings."""
    return df.select(
        col(id_column).cast("long").alias(id_column),
        coalesce("text", lit("")).alias("text"),
    )


def document_key() -> Column:
    """Return the ``doc_key`` join key: the document id, or a hash of the text if the id is null."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("doc_key")


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join documents against the single-column ``keys``. Texts are shuffled only if ``keys`` is large."""
    keyed_documents = documents.select(document_key(), struct("*").alias("document"))
    return (
        Lookup(keys.toDF("doc_key").distinct(), ["doc_key"])
        .join(keyed_documents, "left_anti")
        .select("document.*")
    )


def digest(value: Column | str) -> list[Column]:
    """Return a 128-bit hash, as ``digest_high`` and ``digest_low``, to shuffle in place of a large value."""
    return [
        xxhash64(value).alias("digest_high"),
        xxhash64(lit(1), value).alias("digest_low"),
    ]


DIGEST_COLUMNS = ["digest_high", "digest_low"]
