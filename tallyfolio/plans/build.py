"""Transformation and data quality jobs. They build the same six marts and differ in how they handle invalid data."""

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tallyfolio.concurrency import run_for_each, run_concurrently
from tallyfolio.functions.frames import LazyFrames, create_small_frame
from tallyfolio.operators.staging import Staged, stage_once
from tallyfolio.plans.portfolio import MARTS, Portfolio
from tallyfolio.quality.screening import screen
from tallyfolio.quality.suite import (
    CheckResult,
    Relations,
    all_passed,
    get_raw_relations,
    results_to_dataframe,
    run_checks,
)
from tallyfolio.sources.schemas import (
    RAW_METADATA,
    RAW_PRICES,
    RAW_RATES,
    RAW_TABLES,
    RAW_TRADES,
)
from tallyfolio.storage.scratch import scratch_scope
from tallyfolio.storage.warehouse import Build, Warehouse

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
MONTHLY_MARTS = ("fact_asset_prices", "daily_snapshot")

# The upstream relations that must pass their checks before each relation is built.
DEPENDENCIES = {
    **{name: () for name in RAW_TABLES},
    "stage_trades": (RAW_TRADES,),
    "stage_prices": (RAW_PRICES,),
    "stage_fx_rates": (RAW_RATES,),
    "stage_metadata": (RAW_METADATA,),
    "dim_assets": ("stage_trades", "stage_metadata"),
    "dim_date": ("stage_trades", "stage_prices", "stage_fx_rates"),
    "fact_transactions": ("stage_trades", "dim_assets"),
    "fact_asset_prices": ("stage_prices", "dim_assets", "dim_date"),
    "fact_fx_rates": ("stage_fx_rates", "dim_assets", "dim_date"),
    "daily_snapshot": (
        "fact_transactions",
        "fact_asset_prices",
        "fact_fx_rates",
        "dim_assets",
    ),
}


def build_marts(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date
) -> Build:
    """Rebuild all marts and run all checks. The build is always retained, but published only if the checks pass."""
    Staged.from_raw(raw).create_views()
    with scratch_scope(warehouse.spark):
        staged, rejected = stage_once(raw)
        inputs = ChainMap(get_raw_relations(raw, rejected), staged.relations())
        return _build(
            warehouse, Portfolio(warehouse.spark, staged, as_of), inputs, rejected
        )


def build_screened(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date
) -> Build:
    """Quarantine every row that would fail a staging or mart check, and publish marts built from the valid rows."""
    with scratch_scope(warehouse.spark):
        staged, rejected = stage_once(raw)
        valid, quarantined = screen(staged, as_of)
        return _build(
            warehouse,
            Portfolio(warehouse.spark, valid, as_of),
            valid.relations(),
            {**rejected, **quarantined},
        )


def build_with_quality_gates(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Build and check relations in dependency order, skipping everything downstream of a failed check.

    Each mart that is built replaces its own table; a skipped mart keeps its previous version. Returns each
    relation's ``status``, number of ``failed_checks`` and total ``failures``.
    """
    with scratch_scope(warehouse.spark):
        outcomes = _build_in_order(warehouse, raw, as_of)
    schema = "relation string, status string, failed_checks long, failures long"
    return create_small_frame(
        warehouse.spark,
        [(name, *outcome) for name, outcome in outcomes.items()],
        schema,
    )


def _build_in_order(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date
) -> dict[str, tuple]:
    portfolio = Portfolio(warehouse.spark, Staged.from_raw(raw), as_of)
    relations = {**raw, **portfolio.staged.relations()}
    outcomes: dict[str, tuple] = {}
    sorter = TopologicalSorter(DEPENDENCIES)
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        runnable = [
            name
            for name in ready
            if all(outcomes[upstream][0] == "passed" for upstream in DEPENDENCIES[name])
        ]
        relations |= replace_marts(
            warehouse, portfolio, [name for name in runnable if name in MARTS]
        )
        if "fact_transactions" in runnable and "dim_date" not in relations:
            # The date dimension was skipped and is not written, but trade dates must still be checked against it.
            relations["dim_date"] = portfolio.dim_date()
        results = run_checks(relations, as_of, runnable)
        for name in ready:
            failures = [
                result.failures
                for result in results
                if result.relation == name and result.failures
            ]
            outcome = ("failed" if failures else "passed", len(failures), sum(failures))
            outcomes[name] = outcome if name in runnable else ("skipped", None, None)
        sorter.done(*ready)
    return outcomes


def replace_marts(
    warehouse: Warehouse, portfolio: Portfolio, names: Sequence[str] = MARTS
) -> Relations:
    """Replace each named mart's standalone table, and return the tables read back from storage."""

    def replace_mart(name: str) -> DataFrame:
        table = warehouse.table(name)
        table.replace(portfolio.mart(name))
        return table.read()

    # Marts that do not depend on the date dimension do not need prices or rates either.
    if "dim_date" in names:
        portfolio.prepare()
    return run_for_each(warehouse.spark, replace_mart, names)


def _build(
    warehouse: Warehouse, portfolio: Portfolio, inputs: Relations, quarantine: Relations
) -> Build:
    """Concurrently write and check the marts, check the inputs and write quarantined rows, then finalise the build.

    A mart's checks wait only for that mart and its dimensions.
    """
    spark = warehouse.spark
    build = warehouse.new_build()

    def store_mart(name: str) -> DataFrame:
        if name in MONTHLY_MARTS:
            return build.store_by_month(
                name,
                portfolio.mart(name),
                portfolio.assets.row_count,
                portfolio.asset_days,
            )
        return build.store(name, portfolio.mart(name))

    def store_and_check_marts() -> list[CheckResult]:
        portfolio.prepare()
        return run_checks(
            LazyFrames({name: partial(store_mart, name) for name in MARTS}),
            portfolio.as_of,
        )

    mart_results, input_results, _ = run_concurrently(
        spark,
        store_and_check_marts,
        partial(run_checks, inputs, portfolio.as_of),
        partial(
            run_for_each,
            spark,
            lambda name: build.store(f"quarantine/{name}", quarantine[name]),
            quarantine,
        ),
    )
    results = input_results + mart_results
    build.store(QUALITY_REPORT, results_to_dataframe(spark, results))
    for result in results:
        if result.failures:
            log.info("%s fails %s on %s: %d found", *result)
    build.seal(publish=all_passed(results))
    return build
