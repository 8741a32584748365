"""Tests that compare queries with their DuckDB reference SQL on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfolio.queries.catalog import get_all_queries, sql_definitions
from tests.samples import generate_dirty_tables
from tests.support import assert_same_rows, run_reference_sql, write_tables

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_definitions()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_dirty_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Return a result getter for the selected tests' queries, run concurrently as small queries are latency-bound."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]

    def run_query(data: str, name: str):
        return QUERIES[name](spark, folders[data]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (params["data"], params["name"]): pool.submit(run_query, **params)
            for params in selected_params
        }
    return lambda data, name: futures[data, name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_query_without_reference_sql_handles_dirty_and_empty_tables(
    results, data, name
):
    result = results(data, name)
    if data == "empty":
        assert result.num_rows == (14 if name == "profile_raw_tables" else 0)
    else:
        assert result.num_rows > 0 or name == "similar_asset_pairs"


@pytest.mark.parametrize(
    "name",
    [
        "daily_snapshot",
        "trades_at_fx",
        "asset_allocation",
        "extract_prices",
        "off_market_trades",
        "ledger_reconciliation",
    ],
)
def test_salted_joins_match_reference_sql(spark, folders, without_broadcasts, name):
    assert_same_rows(
        QUERIES[name](spark, folders["awkward"]),
        run_reference_sql(folders["awkward"], name),
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_trade_facts_match_booked_trades_and_have_unique_ids(spark, folders, data):
    facts = QUERIES["fact_transactions"](spark, folders[data]).toArrow()
    assert_same_rows(
        facts.drop_columns("transaction_id"),
        run_reference_sql(folders[data], "booked_trades"),
    )
    assert len(facts["transaction_id"].drop_null().unique()) == facts.num_rows
