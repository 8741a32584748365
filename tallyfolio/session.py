"""Spark session configuration tuned for this library. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The raw tables compress to a few bytes per row and are costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A build compiles several hundred codegen stages, most of which the next build reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # One concurrent writer per month partition avoids a sort when writing the daily marts.
    "spark.sql.maxConcurrentOutputFileWriters": "36",
    # Recording the Python call site of every column costs more than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tallyfolio").config(
        map={**_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
