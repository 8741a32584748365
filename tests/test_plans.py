"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from tallyfolio.analytics import performance
from tallyfolio.operators import valuation
from tallyfolio.plans.portfolio import MARTS, Portfolio
from tallyfolio.queries import checks, jobs
from tallyfolio.queries.common import AS_OF
from tallyfolio.storage.scratch import get_shared_root
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def portfolio(spark, sample_dir):
    return Portfolio.read(spark, sample_dir("sf0.001"), AS_OF).prepare()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", MARTS)
def test_marts_avoid_python_udfs_and_cartesian_products(portfolio, name):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop",
        get_query_plan(portfolio.mart(name)),
    )


@pytest.mark.parametrize("name", ["daily_snapshot", "fact_asset_prices"])
def test_daily_rows_are_exploded_after_single_shuffle_without_raw_scans(
    portfolio, name
):
    plan = get_query_plan(portfolio.mart(name))
    assert count_shuffles(plan) == plan.count("Window ") == 1
    assert plan.index("Generate explode(sequence") < plan.index(
        "Exchange hashpartitioning"
    )
    assert "trade_date" not in plan


def test_trade_facts_require_no_shuffle(portfolio):
    assert (
        count_shuffles(get_query_plan(portfolio.fact_transactions()))
        == count_shuffles(get_query_plan(portfolio.valued_trades()))
        == 0
    )


def test_ledger_is_parsed_once_and_partially_aggregated_before_shuffle(portfolio):
    plan = get_query_plan(
        valuation.trade_days(portfolio.staged.trades).where(
            "date BETWEEN '2025-01-01' AND '2025-06-30'"
        )
    )
    assert plan.count("as date)") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_sum")
    assert "PushedFilters: [IsNotNull(trade_date)" in plan


def test_concentration_applies_window_group_limit_before_shuffle(portfolio):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(performance.compute_concentration(portfolio.daily_valuation())),
    )


def get_executed_plans(spark, since: int = -1) -> dict[int, str]:
    """Return the final physical plans of the session's SQL executions with an ID greater than `since`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 200, 0), 200
    )
    executions = map(recent_executions.apply, range(recent_executions.size()))
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in executions
        if execution.executionId() > since
    }


@pytest.mark.parametrize(
    ("job", "ledger_scans", "price_scans"),
    [
        (checks.quality_report, 1, 1),
        (jobs.build_marts_run, 1, 1),
        (jobs.nightly_run, 3, 2),
    ],
)
def test_jobs_parse_history_once_and_clean_up_scratch_files(
    spark, sample_dir, warehouse, job, ledger_scans, price_scans
):
    last_execution_id = max(get_executed_plans(spark), default=-1)
    scratch_before = get_shared_root(spark).children()
    job(spark, sample_dir("sf0.001"), warehouse.root.path)
    plans = get_executed_plans(spark, since=last_execution_id).values()
    schema_patterns = [
        r"ReadSchema: struct<trade_date:[^\n]*",
        r"ReadSchema: struct<dates:string,tickers:",
    ]
    raw_scan_patterns = [
        rf"Location: [^\n]*(?<!rows)\]\n(?:Pushed[^\n]*\n)?{pattern}"
        for pattern in schema_patterns
    ]
    assert [
        sum(bool(re.search(pattern, plan)) for plan in plans)
        for pattern in raw_scan_patterns
    ] == [ledger_scans, price_scans]
    assert get_shared_root(spark).children() == scratch_before


def test_single_day_read_is_pruned_to_its_month_partition(spark, portfolio, warehouse):
    build = warehouse.new_build()
    day = date(2025, 3, 7)
    last_execution_id = max(get_executed_plans(spark))
    stored_df = build.store_by_month(
        "daily_snapshot", portfolio.daily_snapshot(), portfolio.assets.row_count
    )
    (write_plan,) = get_executed_plans(spark, since=last_execution_id).values()
    assert count_shuffles(write_plan.split("== Initial Plan ==")[0]) == 1

    day_df = build.read_days("daily_snapshot", day, day)
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_id[^\]]*202503", get_query_plan(day_df)
    )
    assert day_df.columns == stored_df.columns == portfolio.daily_snapshot().columns
    assert day_df.count() == portfolio.assets.table.count()


@pytest.mark.parametrize(
    ("rows_a_day", "files_a_month"), [(10, 3), (40_000, 5), (1_000_000, 8)]
)
def test_files_per_month_scale_with_row_count(
    spark, warehouse, rows_a_day, files_a_month
):
    two_months_df = spark.range(0, 40, numPartitions=8).selectExpr(
        "20250101 + id % 2 * 100 AS date_id"
    )
    stored_df = warehouse.new_build().store_by_month("days", two_months_df, rows_a_day)
    assert (len(stored_df.inputFiles()), stored_df.count()) == (2 * files_a_month, 40)
