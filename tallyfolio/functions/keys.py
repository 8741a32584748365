"""Deterministic surrogate keys that are stable across task retries and rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    expr,
    instr,
    lit,
    md5,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from tallyfolio.functions.dates import date_id


def ticker_id(ticker: Column | str = "ticker") -> Column:
    """Return the first 64 bits of the ticker's MD5 digest, which any SQL engine can reproduce.

    Hashing is more expensive than a lookup, so the key is computed once per asset and propagated to the fact tables.
    """
    return conv(substring(md5(ticker), 1, 16), 16, -10).cast("long")


def daily_row_id(code: Column | str, date_col: Column | str = "date") -> Column:
    """Build the row ID for a fact table with one row per code and date."""
    return concat_ws(":", date_id(date_col).cast("string"), code)


def file_row_position() -> Column:
    """Return a Parquet row's file path hash and row index, which distinguish duplicate rows without a shuffle.

    Must be selected directly from the file scan.
    """
    return expr(
        "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row)"
    )


def row_id(position: Column) -> Column:
    """Format a ``file_row_position`` as a string ID."""
    return concat_ws(":", F.hex(position["file"]), position["row"].cast("string"))


def parse_row_id(text: Column) -> Column:
    """Parse a ``daily_row_id`` or ``row_id`` into its sequence ``number`` and the ``stem`` shared by that sequence.

    Any other string is returned whole as the stem, with number 0.
    """

    def build_struct(stem: Column, number: Column) -> Column:
        return struct(stem.alias("stem"), number.cast("long").alias("number"))

    prefix = substring_index(text, ":", 1)
    suffix = substr(text, instr(text, ":") + 1)
    return (
        when(text.rlike(r"^[0-9]{8}:"), build_struct(suffix, prefix))
        .when(text.rlike(r"^[^:]*+:[0-9]{1,18}\z"), build_struct(prefix, suffix))
        .otherwise(build_struct(text, lit(0)))
    )
