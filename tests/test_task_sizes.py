"""Test that task counts scale with input size, task sizes stay bounded, and shuffles are minimal."""

import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lag, spark_partition_id, struct, trunc

from tallyfolio.analytics.performance import compute_daily_gain_attribution
from tallyfolio.functions.partitions import ROWS_PER_TASK
from tallyfolio.operators.facts import get_daily_closes, packed_closes, unpack_closes
from tallyfolio.operators.timeseries import date_window
from tallyfolio.plans.portfolio import Portfolio
from tallyfolio.plans.restatement import (
    copartition_valuations,
    compute_restatement_effects,
)
from tallyfolio.quality import checks, suite
from tallyfolio.queries import audits, jobs, reports, streams
from tallyfolio.queries.checks import quality_report
from tallyfolio.queries.common import AS_OF
from tallyfolio.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
    run_reference_sql,
)
from tests.test_plans import get_executed_plans

TASK_ROWS = 700


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK: str(TASK_ROWS)}):
        yield


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def portfolio(spark, folder):
    with session_settings(spark, {ROWS_PER_TASK: str(TASK_ROWS)}):
        return Portfolio.read(spark, folder, AS_OF).prepare()


def get_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select(spark_partition_id().alias("task")).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_copartitioned_valuations_are_compared_in_small_tasks_without_shuffling_daily_rows(
    spark, folder, portfolio
):
    old, new = copartition_valuations(portfolio, Portfolio.read(spark, folder, AS_OF))
    effects_df = compute_restatement_effects(old, new)
    assert len(re.findall(r"\bExchange ", get_query_plan(effects_df))) == 2
    assert effects_df.rdd.getNumPartitions() >= 2 * portfolio.asset_days / TASK_ROWS
    assert [row.change for row in effects_df.collect()] == [
        "unchanged"
    ] * portfolio.asset_days


def test_snapshot_with_small_tasks_matches_reference(folder, portfolio):
    assert get_max_task_share(portfolio.daily_snapshot()) < 0.5
    assert_same_rows(
        portfolio.daily_snapshot(), run_reference_sql(folder, "daily_snapshot")
    )


def assert_written_compactly_by_small_tasks(build) -> None:
    for mart in ("daily_snapshot", "fact_asset_prices"):
        footers = [
            pq.read_metadata(path)
            for path in Path(build.folder.path, mart, "month_id=202503").glob("part-*")
        ]
        assert len(footers) > 3
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def assert_sized_shuffle_precedes_grouping(df: DataFrame, row_count: int) -> None:
    plan = get_query_plan(df)
    (shuffle,) = re.finditer(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    assert "Aggregate" not in plan[shuffle.end() :]
    assert int(shuffle[1]) >= row_count / TASK_ROWS


def test_price_deduplication_repartitions_before_aggregating(portfolio):
    staged = portfolio.staged
    assert_sized_shuffle_precedes_grouping(
        staged.relations()["stage_prices"], staged.prices.count()
    )
    assert_same_rows(staged.relations()["stage_prices"], staged.prices.distinct())


def run_and_measure_max_shuffle(spark, action: Callable[[], Any]) -> tuple[Any, int]:
    """Run an action and return its result and the maximum number of shuffle records written by any stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, max(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "form", ["'9F3A:' || id", "(20250101 + id % 31) || ':' || (id div 31)"]
)
def test_duplicate_id_count_avoids_shuffling_every_id(spark, form):
    df = spark.range(20_000).union(spark.range(500, 503))
    duplicate_count, shuffle_records = run_and_measure_max_shuffle(
        spark, lambda: checks.count_duplicate_ids(df, expr(form))
    )
    assert duplicate_count == 3 and shuffle_records < 2_000


def test_ids_of_any_format_are_compared_exactly(spark):
    unique_ids = ["A:7", "A:07", "A:71", "00000007:A", "a:7", "A:-7", "A:7:", "A:7\n"]
    duplicate_ids = ["A:63", "20250101:A:B", "", ":", "plain", "A:" + "9" * 30]
    df = spark.createDataFrame(
        [
            (value,)
            for value in [*unique_ids, *duplicate_ids, *duplicate_ids, None, None]
        ],
        "id string",
    )
    assert checks.count_duplicate_ids(df, col("id")) == len(duplicate_ids)


def test_daily_mart_checks_avoid_one_group_per_row(spark, portfolio):
    mart_names = ("fact_asset_prices", "dim_assets", "dim_date")
    marts = {name: materialize(portfolio.mart(name).coalesce(1)) for name in mart_names}
    results, shuffle_records = run_and_measure_max_shuffle(
        spark, lambda: suite.run_checks(marts, AS_OF, mart_names[:1])
    )
    assert suite.all_passed(results) and shuffle_records < portfolio.asset_days / 5


def test_quarantine_and_publish_writes_daily_marts_in_small_tasks(
    spark, folder, warehouse
):
    snapshot_df = jobs.quarantine_and_publish(spark, folder, warehouse.root.path)
    assert_same_rows(snapshot_df, run_reference_sql(folder, "quarantine_and_publish"))
    assert_written_compactly_by_small_tasks(warehouse.published_build())


def test_duplicate_trade_audit_repartitions_before_aggregating(
    spark, folder, portfolio
):
    duplicates_df = audits.repeated_trades(spark, folder)
    assert_sized_shuffle_precedes_grouping(
        duplicates_df, portfolio.staged.trades.count()
    )
    assert_same_rows(duplicates_df, run_reference_sql(folder, "repeated_trades"))


def test_duplicate_trade_audit_groups_signed_zeros_together(spark, tables):
    trades = [
        ("2025-01-02", "AAA", price, "EUR", 1.0) for price in (0.0, -0.0)
    ] * TASK_ROWS
    assert collect_sorted_rows(
        audits.repeated_trades(spark, tables(raw_transactions=trades)), "copies"
    ) == [(len(trades),)]


@pytest.mark.parametrize(
    "query", [streams.stream_positions, streams.stream_trades_at_fx]
)
def test_ledger_replay_avoids_sort_and_shuffle(spark, folder, query):
    last_execution_id = max(get_executed_plans(spark), default=-1)
    result_df = query(spark, folder)
    replay_plans = [
        plan
        for plan in get_executed_plans(spark, since=last_execution_id).values()
        if "/waiting/" in plan
    ]
    assert replay_plans and not any(
        re.search(r"\bSort\b|Exchange", plan) for plan in replay_plans
    )
    assert_same_rows(result_df, run_reference_sql(folder, query.__name__))


def test_price_conflict_audit_repartitions_before_aggregating(spark, folder, portfolio):
    conflicts_df = audits.price_conflicts(spark, folder)
    assert_sized_shuffle_precedes_grouping(
        conflicts_df, portfolio.staged.prices.count()
    )
    assert_same_rows(conflicts_df, run_reference_sql(folder, "price_conflicts"))


def test_gain_attribution_partition_count_scales_with_daily_rows(folder, portfolio):
    gains_df = compute_daily_gain_attribution(portfolio.daily_valuation())
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(ticker#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_query_plan(gains_df),
    )
    assert int(num_partitions) >= portfolio.asset_days / TASK_ROWS
    assert_same_rows(gains_df, run_reference_sql(folder, "daily_gain_explain"))


def test_duplicate_report_avoids_shuffling_unique_ids(spark):
    ids_df = spark.range(20_000).union(spark.range(63, 65)).union(spark.range(64, 65))
    facts = {"fact_transactions": ids_df.selectExpr("'9F3A:' || id AS transaction_id")}
    duplicates, shuffle_records = run_and_measure_max_shuffle(
        spark, lambda: collect_sorted_rows(suite.build_duplicate_report(facts))
    )
    assert [row[2:] for row in duplicates] == [("9F3A:63", 2), ("9F3A:64", 3)]
    assert shuffle_records < 2_000


@pytest.mark.parametrize("query", [quality_report, reports.daily_gain_explain])
def test_ledger_is_repartitioned_before_daily_aggregation(
    spark, folder, portfolio, query
):
    last_execution_id = max(get_executed_plans(spark), default=-1)
    result_df = query(spark, folder)
    (plan,) = (
        plan
        for plan in get_executed_plans(spark, since=last_execution_id).values()
        if "AS units_bought" in plan
    )
    (num_partitions,) = set(
        re.findall(
            r"hashpartitioning\(ticker#\d+, date#\d+, (\d+)\), REPARTITION_BY_NUM", plan
        )
    )
    assert "ENSURE_REQUIREMENTS" not in plan
    assert int(num_partitions) >= portfolio.staged.trades.count() / TASK_ROWS
    assert_same_rows(result_df, run_reference_sql(folder, query.__name__))


@pytest.mark.parametrize("mart", ["fact_asset_prices", "daily_snapshot"])
def test_daily_marts_shuffle_closes_as_one_row_per_ticker_and_month(
    spark, folder, portfolio, mart
):
    mart_df = portfolio.mart(mart)
    materialized_df, shuffle_records = run_and_measure_max_shuffle(
        spark, lambda: materialize(mart_df)
    )
    ticker_month_count = (
        portfolio.closes.select("ticker", trunc("date", "month")).distinct().count()
    )
    trade_day_count = portfolio.trade_days.count() if mart == "daily_snapshot" else 0
    assert (
        shuffle_records
        <= ticker_month_count + trade_day_count + portfolio.assets.row_count
    )
    assert_same_rows(materialized_df, run_reference_sql(folder, mart))


def test_packed_closes_use_one_sized_shuffle_and_round_trip(portfolio):
    prices_df = portfolio.staged.prices
    packed_df = packed_closes(prices_df, prices_df.count())
    assert_sized_shuffle_precedes_grouping(packed_df, prices_df.count())
    assert_same_rows(unpack_closes(packed_df), get_daily_closes(prices_df))


def test_daily_mart_measures_are_not_dictionary_encoded(portfolio, warehouse):
    build = warehouse.new_build()
    build.store_by_month(
        "daily_snapshot", portfolio.daily_snapshot(), portfolio.assets.row_count
    )
    footers = [
        pq.read_metadata(path)
        for path in Path(build.folder.path).glob("daily_snapshot/*/part-*")
    ]
    columns = [
        footer.row_group(0).column(index)
        for footer in footers
        for index in range(footer.num_columns)
    ]
    dictionary_encoded_types = {
        column.physical_type for column in columns if column.has_dictionary_page
    }
    assert dictionary_encoded_types == {"INT64", "BYTE_ARRAY"}


def test_gain_attribution_avoids_sorting_daily_rows(spark, folder):
    gains_df = reports.daily_gain_explain(spark, folder)
    post_explode_plan, _ = get_query_plan(gains_df).split("Generate explode(sequence")
    assert not re.search(r"\b(Sort|Window)\b", post_explode_plan)
    assert_same_rows(gains_df, run_reference_sql(folder, "daily_gain_explain"))


def test_overnight_valuation_matches_one_day_lag(portfolio):
    overnight_df = portfolio.overnight_valuation()
    day_struct = struct(*overnight_df.select("day_before.*").columns)
    expected_df = portfolio.daily_valuation().withColumn(
        "day_before", lag(day_struct).over(date_window())
    )
    assert Counter(overnight_df.collect()) == Counter(
        expected_df.select(overnight_df.columns).collect()
    )
