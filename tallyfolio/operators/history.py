"""Build a slowly changing dimension (SCD Type 2) history from repeated observations of an entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from tallyfolio.storage.scratch import materialize


def build_version_history(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive observations of a key with equal attributes into one row.

    Runs are numbered by ``version``, starting at 1, and are valid from ``valid_from`` until ``valid_to``. The
    latest has ``is_current`` set and a null ``valid_to``.

    To handle skew, no window spans all of a key's rows. Rows are range-partitioned by key and time into evenly
    sized segments, runs are detected within each, and per-segment summaries then merge runs across boundaries.
    """
    observations = df.select(
        key,
        col(time_col).alias("valid_from"),
        tiebreaker,
        struct(*attributes).alias("state"),
    )
    run_starts = materialize(
        _find_run_starts(materialize(observations), key, tiebreaker)
    )
    runs = run_starts.join(_link_segments(run_starts, key), [key, "segment"]).filter(
        "place > continued"
    )
    valid_to = coalesce("next_from", "later_from")
    return runs.select(
        key,
        expr("int(earlier_runs + place - continued) AS version"),
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _find_run_starts(observations: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Return the observations that start a segment or differ from the previous row, numbered by ``place``."""
    segmented = observations.repartitionByRange(
        key, "valid_from", tiebreaker
    ).withColumn("segment", spark_partition_id())
    window = Window.partitionBy(key, "segment").orderBy("valid_from", tiebreaker)
    run_starts = segmented.withColumn("previous", lag("state").over(window)).filter(
        "NOT (previous <=> state)"
    )
    return run_starts.select(
        key,
        "segment",
        "valid_from",
        "state",
        row_number().over(window).alias("place"),
        lead("valid_from").over(window).alias("next_from"),
    )


def _link_segments(run_starts: DataFrame, key: str) -> DataFrame:
    """Summarize each key's segments so that runs can be merged across segment boundaries.

    ``continued`` is 1 if the segment's first run continues from the previous segment, ``earlier_runs`` counts the
    runs in preceding segments, and ``later_from`` is the start of the first new run in a following segment.
    """
    segments = run_starts.groupBy(key, "segment").agg(
        count("*").alias("starts"),
        min_by("state", "place").alias("first_state"),
        max_by("state", "place").alias("last_state"),
        F.min("valid_from").alias("first_from"),
        F.min("next_from").alias("second_from"),
    )
    window = Window.partitionBy(key).orderBy("segment")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy(key)
        .orderBy(desc("segment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continued = (
        lag("last_state").over(window).eqNullSafe(col("first_state")).cast("int")
    )
    return segments.withColumn("continued", continued).select(
        key,
        "segment",
        "continued",
        coalesce(F.sum(expr("starts - continued")).over(preceding), lit(0)).alias(
            "earlier_runs"
        ),
        F.min(expr("if(continued = 1, second_from, first_from)"))
        .over(following)
        .alias("later_from"),
    )
