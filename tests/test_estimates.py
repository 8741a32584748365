"""Test that sketch-based approximations stay within their documented error bounds."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfolio.queries import audits, reports
from tallyfolio.sources.readers import table_path
from tests.samples import generate_dirty_tables
from tests.support import collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_dir, tables):
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else tables(**generate_dirty_tables())
    )


def test_trade_size_quantiles_are_within_rank_tolerance(spark, folder):
    trades = (
        run_reference_sql(folder, "trades_at_fx").to_pandas().dropna(subset="cost_base")
    )
    groups = dict(
        list(
            trades.cost_base.abs().groupby(
                [trades.currency_code, trades.date_id // 100]
            )
        )
    )
    estimates = reports.approx_trade_size_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == [
        (*key, percentile) for key in sorted(groups) for percentile in (50, 90, 99)
    ]
    for row in estimates:
        sizes = groups[row.currency_code, row.month_id]
        min_rank = (sizes < row.size_base).sum() + 1
        max_rank = (sizes <= row.size_base).sum()
        rank_tolerance = 0.002 * len(sizes) + 1
        assert row.trades == len(sizes) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(sizes) * row.percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_traded_tickers_is_close_to_exact_count(spark, folder):
    exact_counts = sorted(
        tuple(row.values())
        for row in run_reference_sql(folder, "exact_traded_tickers").to_pylist()
    )
    expected = [
        (day, trade_count, pytest.approx(ticker_count, rel=0.05, abs=2))
        for day, trade_count, ticker_count in exact_counts
    ]
    assert collect_sorted_rows(reports.approx_traded_tickers(spark, folder)) == expected


def test_30_day_ticker_count_handles_high_cardinality_and_empty_windows(spark, tables):
    trades = [("2025-11-01", f"T{i}", 1.0, "USD", 1.0) for i in range(60_000)]
    counts = collect_sorted_rows(
        reports.approx_traded_tickers(spark, tables(raw_transactions=trades))
    )
    assert [row[1:] for row in counts] == [
        (60_000, pytest.approx(60_000, rel=0.05))
    ] * 30 + [(0, 0)] * 31


def assert_profile_matches_data(spark, input_dir: str) -> None:
    profile = audits.profile_raw_tables(spark, input_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 14
    for row in profile:
        column = pq.read_table(table_path(input_dir, row.table_name))[row.column_name]
        value_counts = column.drop_null().value_counts().to_pylist()
        assert (row.total_rows, row.null_rows) == (len(column), column.null_count)
        assert row.distinct_values == pytest.approx(len(value_counts), rel=0.05, abs=2)
        frequencies = {
            entry["values"]: entry["counts"] / len(column)
            for entry in value_counts
            if column.type == pa.string()
        }
        assert {
            value for value, frequency in frequencies.items() if frequency >= 0.05
        } <= set(row.frequent_values)
        assert all(frequencies[value] >= 0.04 for value in row.frequent_values)


def test_profiles_match_raw_tables(spark, folder):
    assert_profile_matches_data(spark, folder)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    tickers = (
        [""] * 5000
        + ["ALMOST"] * 3999
        + [None] * 20_000
        + [f"T{i}" for i in range(71_001)]
    )
    assert_profile_matches_data(
        spark,
        tables(raw_asset_metadatas=[(ticker, ticker, None) for ticker in tickers]),
    )
