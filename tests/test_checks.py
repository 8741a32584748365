"""Test that every declared data quality check passes on valid data and fails on invalid data."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyfolio.plans.portfolio import MARTS, Portfolio
from tallyfolio.quality import suite
from tallyfolio.queries.checks import check_not_null, quality_report
from tallyfolio.sources.readers import read_tables
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.storage.scratch import materialize
from tests.samples import SMALL_AS_OF, SMALL_PORTFOLIO, make_small_portfolio
from tests.support import collect_sorted_rows

BAD_VALUES = {
    "price": "-1",
    "rate": "-1",
    "trade_price": "-1",
    "amount": "-1000",
    "date_id": "20991231",
    "ticker_id": "0",
    "currency_code": "XXX",
}


def test_valid_portfolio_passes_all_checks(spark, tables, warehouse):
    quality_report(spark, tables(**SMALL_PORTFOLIO), warehouse.root.path, SMALL_AS_OF)
    report_rows = warehouse.table("quality_report").read().collect()
    assert all(row.passed and row.failures == 0 for row in report_rows)
    assert Counter(row.check_name for row in report_rows) == {
        "not_null": 59,
        "unique": 10,
        "relationships": 6,
        "not_negative": 3,
        "not_oversold": 1,
        "not_future": 1,
        "unique_combination": 1,
    }


@pytest.fixture
def spoiled_relations(spark, tables):
    """Return each relation with duplicated rows, an all-null row and, except for dimensions, a row of invalid values."""
    input_dir = tables(**SMALL_PORTFOLIO)
    portfolio = Portfolio.read(spark, input_dir, SMALL_AS_OF).prepare()
    relations = {
        **read_tables(spark, input_dir, RAW_TABLES),
        **portfolio.staged.relations(),
    }
    relations |= {name: materialize(portfolio.mart(name)) for name in MARTS}

    def make_single_row_df(df, values):
        return spark.range(1).select(
            *(lit(values.get(field.name)).cast(field.dataType) for field in df.schema)
        )

    return {
        name: df.union(df)
        .union(make_single_row_df(df, {}))
        .union(make_single_row_df(df, {} if "dim_" in name else BAD_VALUES))
        for name, df in relations.items()
    }


def test_every_check_fails_on_invalid_data(spoiled_relations):
    results = suite.run_checks(spoiled_relations, SMALL_AS_OF)
    assert len(results) == 81
    assert [result for result in results if not result.failures] == []
    assert {
        result.failures
        for result in results
        if result.check_name in ("relationships", "not_future")
    } == {1}
    assert {
        row[1:]
        for row in collect_sorted_rows(suite.build_orphan_report(spoiled_relations))
    } == {
        (column, BAD_VALUES[column], 1)
        for column in ("date_id", "ticker_id", "currency_code")
    }


def test_rows_with_nulls_are_quarantined(spark, tables, warehouse):
    input_dir = tables(
        **make_small_portfolio(
            raw_asset_prices=[("2026-05-04", "AAA", None), ("2026-05-04", "AAA", "")]
        )
    )
    null_counts_df = check_not_null(spark, input_dir, warehouse.root.path, SMALL_AS_OF)
    assert collect_sorted_rows(null_counts_df.filter("null_rows > 0")) == [
        ("raw_asset_prices", "price", 9, 1)
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("raw_asset_prices_with_nulls").read()
    ) == [("2026-05-04", "AAA", None)]
