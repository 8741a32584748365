"""The nightly job. It can be run from any scheduler and is safe to retry after a failure."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyfolio.concurrency import run_for_each
from tallyfolio.functions.frames import union_all
from tallyfolio.operators.staging import Staged
from tallyfolio.plans.build import build_marts
from tallyfolio.plans.load import run_load
from tallyfolio.plans.portfolio import MARTS
from tallyfolio.plans.sheets import StepListener, log_step
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.storage.warehouse import Build, Warehouse

Builder = Callable[[Warehouse, Mapping[str, DataFrame], date], Build]


def run_nightly(
    warehouse: Warehouse,
    landed: Mapping[str, DataFrame],
    as_of: date,
    on_step: StepListener = log_step,
    builder: Builder = build_marts,
    guarded: bool = False,
) -> Build:
    """Load the landed input, then rebuild the marts from the full history.

    The latest build is reused if it has the same builder, raw batches and ``as_of`` date.
    No build is started if a ``guarded`` load aborts.
    """
    run_load(warehouse, landed, on_step, guarded)
    batch_counts = (str(len(warehouse.raw(name).batches())) for name in RAW_TABLES)
    fingerprint = "-".join([builder.__name__, f"{as_of:%Y%m%d}", *batch_counts])
    latest = warehouse.latest_build()
    if latest is not None and latest.has_basis(fingerprint):
        return latest
    build = builder(warehouse, warehouse.read_raw(), as_of)
    build.record_basis(fingerprint)
    on_step("marts")
    return build


def count_build_rows(warehouse: Warehouse, build: Build) -> DataFrame:
    """Return the ``row_count`` of every raw table, staging relation and mart."""
    raw = warehouse.read_raw()
    return count_rows(
        {
            **raw,
            **Staged.from_raw(raw).relations(),
            **run_for_each(warehouse.spark, build.read, MARTS),
        }
    )


def count_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``relation``."""
    return union_all(
        df.agg(lit(name).alias("relation"), count("*").alias("row_count"))
        for name, df in relations.items()
    )
