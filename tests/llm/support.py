"""Helpers for the corpus tests. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.sources.readers import table_path

_SYLLABLES = "ba be bo da de fa fe ga go ha he ka ke la le ma me na ne pa pe ra re sa se ta te va ve wa zé".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "count node component fingerprint score size key rank words document gone host tokens _salt _key".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 𝔸\u00a0x\u2028y \x00",
    "tie tie tie tie",
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], repeated: Iterable[int] = ()
) -> DataFrame:
    """Build documents with zero-based IDs and conflicting columns, duplicating rows at the ``repeated`` indices."""
    rows = [*enumerate(texts), *((index, texts[index]) for index in repeated)]
    return with_conflicting_columns(
        create_small_frame(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in _CONFLICTING_COLUMNS} | {
        "odd name.": create_map(lit("a"), lit(1))
    }
    return df.coalesce(2).withColumns(extra_columns)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(query: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(query))
