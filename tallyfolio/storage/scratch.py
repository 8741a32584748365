"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyfolio.storage.folders import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfolio-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder under the shared root."""
    return get_shared_root(spark) / f"tallyfolio-{label}-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new folder that is deleted with the enclosing ``scratch_scope``, or otherwise on application exit."""
    scope = _scope.get()
    return (
        scope / uuid4().hex
        if scope
        else new_folder(spark, "scratch").create_temporary()
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running jobs do not accumulate scratch files."""
    with new_folder(spark, "scratch").temporarily() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Downstream plans see its actual size and can prune columns."""
    return (new_scratch_folder(df.sparkSession) / "rows").store(df, compact)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates over all its rows.

    The metrics are computed from the stored data. An ``Observation`` would avoid that extra scan, but it blocks
    forever if a busy cluster drops its listener event.
    """
    stored_df = materialize(df)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )
