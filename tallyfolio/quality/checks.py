"""Reusable data quality checks. Each returns its violations, so an empty result means that it passes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    grouping,
    lit,
    when,
)

from tallyfolio.functions.dates import date_id
from tallyfolio.functions.frames import union_all, with_columns_evaluated_once
from tallyfolio.functions.keys import parse_row_id
from tallyfolio.operators.lookup import Lookup
from tallyfolio.settings import UNIT_TOLERANCE


def is_negative(column: str) -> Column:
    return col(column) < 0


def is_oversold(column: str) -> Column:
    """Check whether a net amount is negative by more than the rounding tolerance for fractional trades."""
    return col(column) < -UNIT_TOLERANCE


def is_future(column: str, as_of: date) -> Column:
    """Check whether a yyyymmdd date key is after ``as_of``."""
    return col(column) > date_id(lit(as_of))


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.filter(" OR ".join(f"{column} IS NULL" for column in columns))


def find_duplicate_values(
    df: DataFrame, column: str, label_column: str | None = None
) -> DataFrame:
    """Return each duplicated non-null ``value`` as a string, with its ``occurrences``.

    Surrogate keys are not human-readable, so ``label_column`` can name a column to report instead.
    """
    display_value = F.min(label_column) if label_column else col(column)
    counts = (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(display_value.alias("value"), count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1").selectExpr(
        "string(value) AS value", "occurrences"
    )


def find_duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of column values, with its ``occurrences``."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[Column]) -> list[int]:
    """For each key, count the non-null values that occur more than once."""
    values = union_all(
        df.select(key.alias(f"key_{index}")) for index, key in enumerate(keys)
    )
    return list(
        find_duplicate_combinations(values, values.columns)
        .agg(*map(count, values.columns))
        .first()
    )


def count_duplicate_ids(df: DataFrame, row_id: Column) -> int:
    """Count duplicated row IDs. Like ``count_duplicate_keys``, but optimized for large tables."""
    return count_duplicate_keys(find_candidate_duplicate_ids(df, row_id), [col("id")])[
        0
    ]


def find_candidate_duplicate_ids(df: DataFrame, row_id: Column) -> DataFrame:
    """Return the ``id`` of each row whose ID may be duplicated. There can be false positives, but no false negatives.

    Each ID sets one bit in a bitmap for its block of 64 consecutive IDs, and only the blocks are grouped and shuffled.
    Equal IDs set the same bit, so a block with as many set bits as rows has no duplicates.
    The ID format affects only performance.
    """
    ids = df.select(row_id.alias("id")).dropna()
    id_bits = with_columns_evaluated_once(
        ids, parts=parse_row_id(col("id").cast("string"))
    ).selectExpr(
        "id",
        "xxhash64(parts.stem, parts.number div 64) AS block",
        "shiftleft(1L, int(parts.number % 64)) AS bit",
    )
    blocks = id_bits.groupBy("block").agg(
        count("*").alias("count"), bit_or("bit").alias("bits")
    )
    candidate_blocks = Lookup(
        blocks.filter("count > bit_count(bits)").drop("bits"), ["block"]
    )
    if not candidate_blocks.row_count:
        return ids.limit(0)
    return candidate_blocks.join(
        id_bits, "left_semi", key_counts=candidate_blocks.table
    ).select("id")


def aggregate_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], measures: Mapping[str, Column]
) -> DataFrame:
    """Return each ``value`` of each foreign key with its ``key_rows``, the given measures and an ``is_orphan`` flag.

    ``parents`` maps each foreign key column to its dimension. All keys are counted in a single pass, and
    only their distinct values are joined to the dimensions.
    """
    # Group by copies of the keys so that the measures can read the original columns in every grouping set.
    key_copies = {f"key_{column}": col(column) for column in parents}
    column_name = coalesce(
        *(when(grouping(key) == 0, column) for key, column in zip(key_copies, parents))
    )
    measures = {"column_name": column_name, "key_rows": count("*"), **measures}
    grouped = df.withColumns(key_copies).groupingSets(
        [[key] for key in key_copies], *key_copies
    )
    aggregated = grouped.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    keys = aggregated.select(
        *measures,
        coalesce(*(col(key).cast("string") for key in key_copies)).alias("value"),
    )
    parent_keys = union_all(
        parent.selectExpr(
            f"'{column}' AS column_name",
            f"string({column}) AS value",
            "true AS is_known",
        )
        for column, parent in parents.items()
    )
    keys = keys.join(parent_keys.distinct(), ["column_name", "value"], "left")
    return keys.withColumn(
        "is_orphan", expr("value IS NOT NULL AND is_known IS NULL")
    ).drop("is_known")


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign keys missing from the parent's column of the same name, with their ``orphan_rows`` count."""
    orphans = aggregate_foreign_keys(df, parents, {}).filter("is_orphan")
    return orphans.selectExpr("column_name", "value", "key_rows AS orphan_rows")


def find_oversold_tickers(trades: DataFrame) -> DataFrame:
    """Return tickers with more units sold than bought in total, with their ``net_amount``."""
    net_positions = trades.groupBy("ticker").agg(F.sum("amount").alias("net_amount"))
    return net_positions.filter(is_oversold("net_amount"))
