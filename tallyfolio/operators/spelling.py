"""Fuzzy-match mistyped codes to known codes without a cross join.

Each known code is split into segments. A single edit affects only one segment, so a hash of the prefix and suffix
around each segment serves as a blocking key for the join. Short codes have one segment per character. The segment
count is capped, so longer codes get longer segments and the cost grows linearly with code length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    xxhash64,
)

from tallyfolio.functions.text import strip

_MAX_SEGMENTS = 16


def suggest_codes(unknown_df: DataFrame, known_df: DataFrame, column: str) -> DataFrame:
    """Add the closest known code as ``suggestion`` to ``unknown_df``, which must have one row per code.

    ``suggestion`` is the trimmed code if that is known, otherwise the first known code in sort order at a
    Levenshtein distance of 1, otherwise null.
    """
    candidate = col("candidate")
    input_code = col("typed")
    index = _explode_segment_patterns(
        known_df.select(col(column).alias("candidate")).distinct(),
        candidate,
        F.length(candidate),
    )
    lengths = explode(
        sequence(greatest(F.length(input_code) - 1, lit(0)), F.length(input_code) + 1)
    )
    probes = _explode_segment_patterns(
        unknown_df.select(column, strip(column).alias("typed")), input_code, lengths
    )
    matches = probes.join(index, "pattern").filter(
        levenshtein(input_code, candidate, 1) >= 0
    )
    best_match = F.min(struct(candidate != input_code, candidate))["candidate"]
    return unknown_df.join(
        matches.groupBy(column).agg(best_match.alias("suggestion")), column, "left"
    )


def _explode_segment_patterns(
    df: DataFrame, code: Column, known_length: Column
) -> DataFrame:
    """Explode to one row per segment of a code of ``known_length``, adding its blocking key as ``pattern``."""
    length = col("known_length")
    num_segments = least(greatest(length, lit(1)), lit(_MAX_SEGMENTS))
    segments_df = df.withColumn("known_length", known_length)
    segments_df = segments_df.withColumn(
        "segment", explode(sequence(lit(0), num_segments - 1))
    )
    start, end = (
        floor(length.cast("long") * (col("segment") + offset) / num_segments).cast(
            "int"
        )
        for offset in (0, 1)
    )
    pattern = xxhash64(length, "segment", left(code, start), right(code, length - end))
    return segments_df.select(*df.columns, pattern.alias("pattern"))
