"""Test batch job outputs, publishing and failure recovery. All input is synthetic."""

from datetime import date, datetime

import pytest

from tallyfolio.operators.staging import Staged, clean_fetched_prices
from tallyfolio.plans import build, load, nightly
from tallyfolio.plans.incremental import IncrementalSnapshot
from tallyfolio.plans.portfolio import MARTS
from tallyfolio.plans.price_book import PriceBook
from tallyfolio.queries import jobs, marts
from tallyfolio.sources.readers import read_table, read_tables
from tallyfolio.sources.responses import parse_fetched_prices
from tallyfolio.sources.schemas import LANDED_TABLES, RAW_TABLES
from tallyfolio.storage.warehouse import Warehouse
from tests.samples import (
    SMALL_AS_OF,
    SMALL_LANDING,
    SMALL_PORTFOLIO,
    generate_dirty_tables,
    make_fx_payload,
    make_metadata_payload,
    make_price_payload,
    make_sheet_csv,
    make_small_portfolio,
)
from tests.support import (
    Crash,
    assert_same_rows,
    crashing_after_write,
    collect_sorted_rows,
    run_reference_sql,
)

EVENING = datetime(2026, 5, 6, 18)
NIGHT = datetime(2026, 5, 7, 2)
NEXT_DAY = date(2026, 5, 6)


def raw_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(df) for name, df in warehouse.read_raw().items()}


def build_expected_tables() -> dict[str, list[tuple]]:
    rows_by_table = make_small_portfolio(
        raw_transactions=[("2026-05-06", "eee", 20.0, "CHF", 3.0)] * 2,
        raw_asset_prices=[("2026-05-06T00:00:00.000Z", "EEE", "21.5")] * 2,
        raw_currency_exchange_price=[("2026-05-06", "CHF", 0.5)],
    )
    rows_by_table["raw_asset_metadatas"] = [
        ("AAA", "Alpha Corp", "XA"),
        ("EEE", "Epsilon AG", "XA"),
    ]
    return {name: sorted(rows) for name, rows in rows_by_table.items()}


@pytest.fixture
def landed(spark, tables, warehouse):
    """Seed the warehouse with the small portfolio and return the landing tables for one nightly run."""
    input_dir = tables(**SMALL_PORTFOLIO, **SMALL_LANDING)
    load.import_history(warehouse, read_tables(spark, input_dir, RAW_TABLES))
    return read_tables(spark, input_dir, LANDED_TABLES)


def test_load_appends_replaces_archives_and_quarantines(warehouse, landed):
    assert load.run_load(warehouse, landed) == [1]
    assert load.run_load(warehouse, landed) == []
    assert raw_rows(warehouse) == build_expected_tables()
    assert (
        collect_sorted_rows(warehouse.archive("trade_inbox").read())
        == SMALL_LANDING["trade_inbox"][:1]
    )
    assert collect_sorted_rows(warehouse.quarantine("trade_inbox").read(), "line") == [
        ("ask the broker",)
    ]
    assert collect_sorted_rows(warehouse.quarantine("responses").read(), "payload") == [
        ("<html>",)
    ]


@pytest.mark.parametrize(
    "last_write",
    [
        "claims",
        "raw/raw_transactions",
        "archive/trade_inbox",
        "raw/raw_asset_prices",
        "raw/raw_currency",
    ],
)
def test_load_is_exactly_once_when_new_data_arrives_after_crash(
    spark, tables, warehouse, landed, last_write
):
    with crashing_after_write(last_write), pytest.raises(Crash):
        load.run_load(warehouse, landed)
    inbox = [
        *SMALL_LANDING["trade_inbox"],
        (2, NIGHT, make_sheet_csv("2026-05-06,AAA,130,USD,1")),
    ]
    updated_landing = read_tables(
        spark, tables(**SMALL_LANDING | {"trade_inbox": inbox}), LANDED_TABLES
    )
    load.run_load(Warehouse(spark, warehouse.root.path), updated_landing)

    expected = build_expected_tables()
    expected["raw_transactions"] = sorted(
        [*expected["raw_transactions"], ("2026-05-06", "AAA", 130.0, "USD", 1.0)]
    )
    assert raw_rows(warehouse) == expected
    assert collect_sorted_rows(warehouse.archive("trade_inbox").read(), "file_id") == [
        (1,),
        (2,),
    ]


def test_resumed_load_raises_when_input_is_missing(spark, tables, warehouse, landed):
    with crashing_after_write("claims"), pytest.raises(Crash):
        load.run_load(warehouse, landed)
    incomplete_landing = read_tables(
        spark, tables(**SMALL_LANDING | {"trade_inbox": []}), LANDED_TABLES
    )
    with pytest.raises(FileNotFoundError, match="1 of trade_inbox"):
        load.run_load(warehouse, incomplete_landing)


def test_files_stay_pending_until_their_trades_are_stored(warehouse, landed):
    with crashing_after_write("raw/raw_transactions"), pytest.raises(Crash):
        load.run_load(warehouse, landed)
    assert warehouse.archive("trade_inbox").batches() == []


def test_metadata_is_retained_after_landing_directory_is_cleared(
    spark, tables, warehouse, landed
):
    load.run_load(warehouse, landed)
    new_metadata_dir = tables(
        metadata_responses=[(9, NIGHT, "BBB", make_metadata_payload("Beta SA"))]
    )
    load.run_load(warehouse, read_tables(spark, new_metadata_dir, LANDED_TABLES))
    assert [row[0] for row in raw_rows(warehouse)["raw_asset_metadatas"]] == [
        "AAA",
        "BBB",
        "EEE",
    ]


def test_guarded_nightly_run_aborts_until_fetches_succeed(
    spark, tables, warehouse, landed
):
    def run_guarded(**responses):
        landed_tables = read_tables(
            spark, tables(**SMALL_LANDING | responses), LANDED_TABLES
        )
        return nightly.run_nightly(warehouse, landed_tables, NEXT_DAY, guarded=True)

    with crashing_after_write("loads/released"), pytest.raises(Crash):
        run_guarded(metadata_responses=[])
    with pytest.raises(load.LoadAbortedError) as exc_info:
        run_guarded(metadata_responses=[])
    assert collect_sorted_rows(
        warehouse.quarantine(load.FAILED_FETCHES).read_batch(exc_info.value.load)
    ) == [
        *(("metadata", ticker, "no_response") for ticker in ("AAA", "BBB", "CCC")),
        ("prices", "AAA", "rejected"),
    ]
    original_tables = {name: sorted(rows) for name, rows in SMALL_PORTFOLIO.items()}
    assert raw_rows(warehouse) == original_tables | {
        "raw_transactions": build_expected_tables()["raw_transactions"]
    }
    assert warehouse.latest_build() is None

    delisted_responses = [
        (3, NIGHT, "BBB", make_metadata_payload(None)),
        (4, NIGHT, "CCC", make_metadata_payload("")),
    ]
    completed_build = run_guarded(
        metadata_responses=SMALL_LANDING["metadata_responses"] + delisted_responses,
        price_responses=[*SMALL_LANDING["price_responses"], (5, NIGHT, "AAA", "[]")],
    )
    assert (
        completed_build.is_published and raw_rows(warehouse) == build_expected_tables()
    )


def test_partial_build_is_not_visible_and_nightly_run_is_idempotent(warehouse, landed):
    with crashing_after_write("fact_fx_rates"), pytest.raises(Crash):
        nightly.run_nightly(warehouse, landed, NEXT_DAY)
    assert warehouse.latest_build() is None

    completed_build = nightly.run_nightly(warehouse, landed, NEXT_DAY)
    assert (
        nightly.run_nightly(warehouse, landed, NEXT_DAY)
        == completed_build
        == warehouse.published_build()
    )
    last_day_df = completed_build.read("daily_snapshot").filter("date_id = 20260506")
    assert collect_sorted_rows(last_day_df, "ticker", "market_value_base") == [
        ("AAA", 468.75),
        ("EEE", 258),
    ]
    assert raw_rows(warehouse) == build_expected_tables()


def test_failed_build_is_retained_without_replacing_published_build(
    spark, tables, warehouse
):
    raw_tables = read_tables(spark, tables(**SMALL_PORTFOLIO), RAW_TABLES)
    first_build, second_build = (
        build.build_marts(warehouse, raw_tables, SMALL_AS_OF) for _ in range(2)
    )
    for name in MARTS:
        assert_same_rows(second_build.read(name), first_build.read(name))

    bad_prices = [("2026-05-04", "CCC", "-1"), ("2026-05-04", "CCC", "n/a")]
    invalid_tables = read_tables(
        spark, tables(**make_small_portfolio(raw_asset_prices=bad_prices)), RAW_TABLES
    )
    failed_build = build.build_marts(warehouse, invalid_tables, SMALL_AS_OF)
    assert (warehouse.published_build(), warehouse.latest_build()) == (
        second_build,
        failed_build,
    )
    assert collect_sorted_rows(
        failed_build.read("quality_report").filter("NOT passed"),
        "relation",
        "check_name",
    ) == [("stage_prices", "not_negative")]
    assert collect_sorted_rows(
        failed_build.read("quarantine/raw_asset_prices"), "price", "reason"
    ) == [("n/a", "bad_number")]


def test_gated_build_skips_only_tables_downstream_of_failure(spark, tables, warehouse):
    valid_status_df = jobs.gated_build(
        spark, tables(**SMALL_PORTFOLIO), warehouse.root.path, SMALL_AS_OF
    )
    assert {tuple(row[1:]) for row in valid_status_df.collect()} == {("passed", 0, 0)}

    bad_rates = [("2026-05-02", "USD", -1.0), ("2026-05-03", "USD", -1.0)]
    input_dir = tables(**make_small_portfolio(raw_currency_exchange_price=bad_rates))
    status_df = jobs.gated_build(spark, input_dir, warehouse.root.path, SMALL_AS_OF)
    skipped_marts = ["daily_snapshot", "dim_date", "fact_asset_prices", "fact_fx_rates"]
    assert collect_sorted_rows(status_df.filter("status <> 'passed'")) == [
        *((name, "skipped", None, None) for name in skipped_marts),
        ("stage_fx_rates", "failed", 1, 2),
    ]
    assert {name: warehouse.table(name).batches() for name in MARTS} == {
        name: [0] if name in skipped_marts else [0, 1] for name in MARTS
    }


def test_screening_quarantines_invalid_rows_with_reason_and_publishes_valid_rows(
    spark, tables, warehouse
):
    rows_by_table = make_small_portfolio(
        raw_transactions=[
            ("2026-05-01", "AAA", -1.0, "GBP", -99.0),
            ("2026-05-06", "AAA", 1.0, "GBP", -99.0),
            ("2026-05-02", "BBB", 1.0, "USD", 1.0),
            ("2026-05-02", "CCC", 1.0, "GBP", -1.0),
        ],
        raw_asset_prices=[("2026-05-02", "AAA", "-1")] * 2,
        raw_currency_exchange_price=[("2026-05-02", "USD", 0.0)],
        raw_asset_metadatas=[
            ("DDD", "Delta", "XA"),
            ("EEE", "Delta", "XA"),
            ("FFF", "F", "XA"),
            ("FFF", "G", "XA"),
        ],
    )
    published_build = build.build_screened(
        warehouse, read_tables(spark, tables(**rows_by_table), RAW_TABLES), SMALL_AS_OF
    )
    assert warehouse.published_build() == published_build
    assert (
        collect_sorted_rows(published_build.read("fact_transactions"), "ticker")
        == [("AAA",)] * 2
    )
    assert collect_sorted_rows(
        published_build.read("quarantine/stage_trades")
        .groupBy("ticker", "reason")
        .count()
    ) == [
        ("AAA", "negative_price", 1),
        ("AAA", "outside_calendar", 1),
        ("BBB", "several_currencies", 3),
        ("CCC", "oversold", 3),
        ("DDD", "no_metadata", 1),
    ]
    assert collect_sorted_rows(
        published_build.read("quarantine/stage_prices"), "reason"
    ) == [("negative_price",)]
    assert collect_sorted_rows(
        published_build.read("quarantine/stage_fx_rates"), "reason"
    ) == [("rate_not_positive",)]
    assert collect_sorted_rows(
        published_build.read("quarantine/stage_metadata").groupBy("reason").count()
    ) == [
        ("repeated_ticker", 2),
        ("shared_name", 2),
    ]


def test_dashboard_refresh_overwrites_all_four_reports(spark, tables, warehouse):
    jobs.dashboard_refresh(
        spark, tables(**SMALL_PORTFOLIO), warehouse.root.path, SMALL_AS_OF
    )
    input_dir = tables(**generate_dirty_tables())
    jobs.dashboard_refresh(spark, input_dir, warehouse.root.path)
    for name in (
        "portfolio_value_over_time",
        "top_bottom_performers",
        "asset_allocation",
        "gain_attribution",
    ):
        assert_same_rows(
            warehouse.table(name).read(), run_reference_sql(input_dir, name)
        )


def test_price_upsert_applies_revisions_and_is_idempotent(spark, tables, warehouse):
    quotes = [
        (3, EVENING, "2026-05-05", 200),
        (1, NIGHT, "2026-05-05", 150),
        (2, NIGHT, "2026-05-05", 124),
    ]
    quotes += [
        (4, NIGHT, "2026-05-04", 120),
        (5, NIGHT, "2026-05-06", 130),
        (6, NIGHT, "someday", 1),
    ]
    responses = [
        (response_id, fetched_at, "aaa", make_price_payload(day, close))
        for response_id, fetched_at, day, close in quotes
    ]
    input_dir = tables(**SMALL_PORTFOLIO, price_responses=responses)
    for _ in range(2):
        price_book = PriceBook(warehouse)
        price_book.start(
            Staged.from_raw(read_tables(spark, input_dir, RAW_TABLES)).prices
        )
        price_book.merge(
            clean_fetched_prices(
                parse_fetched_prices(read_table(spark, input_dir, "price_responses"))
            )
        )
        assert [
            row[2:]
            for row in collect_sorted_rows(price_book.read().filter("ticker = 'AAA'"))
        ] == [
            (100, 100, "unchanged"),
            (120, 120, "unchanged"),
            (124, 125, "updated"),
            (130, None, "inserted"),
        ]


def test_late_arriving_response_does_not_overwrite_newer_price(
    spark, tables, warehouse
):
    for response_id, fetched_at, close in [(1, NIGHT, 12), (2, EVENING, 11)]:
        response = (
            response_id,
            fetched_at,
            "AAA",
            make_price_payload("2026-05-05", close),
        )
        prices_df = jobs.price_upsert(
            spark,
            tables(**SMALL_PORTFOLIO, price_responses=[response]),
            warehouse.root.path,
        )
        assert collect_sorted_rows(prices_df.filter("action <> 'unchanged'")) == [
            (SMALL_AS_OF, "AAA", 12, 125, "updated")
        ]


def test_restatement_audit_breaks_down_changes_by_cause(spark, tables, warehouse):
    input_dir = tables(
        **SMALL_PORTFOLIO,
        trade_inbox=[(1, NIGHT, make_sheet_csv("2026-05-05,AAA,125,USD,2"))],
        price_responses=[(1, NIGHT, "AAA", make_price_payload("2026-05-05", 130))],
        metadata_responses=[
            (i, NIGHT, ticker, make_metadata_payload(ticker))
            for i, ticker in enumerate(["AAA", "CCC", "DDD"])
        ],
        fx_responses=[(1, NIGHT, make_fx_payload("2026-05-05", USD=2))],
    )
    report = collect_sorted_rows(
        jobs.restatement_audit(spark, input_dir, warehouse.root.path, SMALL_AS_OF)
    )
    # AAA goes from 6 units at 125 (FX rate 1.6) to 8 at 130 (FX rate 2). BBB, worth 110, loses its metadata.
    assert report[-2:] == [
        (20260504, 1, 1, 628.75, -110, 0, 0, 0, 518.75),
        (20260505, 1, 1, 578.75, -110, 156.25, 25, -130, 520),
    ]
    change_counts_df = (
        warehouse.table("restated_holdings").read().groupBy("ticker", "change").count()
    )
    assert collect_sorted_rows(change_counts_df) == [
        ("AAA", "restated", 1),
        ("BBB", "dropped", 5),
        ("DDD", "added", 5),
    ]


def test_incremental_snapshot_matches_full_rebuild(spark, tables, warehouse):
    rows_by_table = make_small_portfolio(
        raw_asset_metadatas=[("EEE", "Epsilon AG", "XA")]
    )
    snapshot = IncrementalSnapshot(
        warehouse, read_tables(spark, tables(**rows_by_table), RAW_TABLES)
    )
    snapshot.start(SMALL_AS_OF)
    inbox = []

    def update_and_verify(as_of: date, *trades: tuple) -> list[tuple]:
        if trades:
            inbox.append(
                (
                    len(inbox),
                    EVENING,
                    make_sheet_csv(*(",".join(map(str, trade)) for trade in trades)),
                )
            )
            rows_by_table["raw_transactions"] += trades
        changes_df = snapshot.update(
            read_table(spark, tables(trade_inbox=inbox), "trade_inbox"), as_of
        )
        assert_same_rows(
            snapshot.read(), marts.daily_snapshot(spark, tables(**rows_by_table), as_of)
        )
        return collect_sorted_rows(changes_df.groupBy("ticker", "action").count())

    backdated_trade = ("2026-05-04", "AAA", 119.0, "USD", 0.0)
    conflicting_currency_trade = ("2026-05-06", "BBB", 1.0, "USD", 1.0)
    assert update_and_verify(
        NEXT_DAY,
        backdated_trade,
        conflicting_currency_trade,
        ("2026-05-06", "EEE", 2.0, "EUR", 1.0),
    ) == [
        ("AAA", "inserted", 1),
        ("AAA", "restated", 2),
        ("CCC", "inserted", 1),
        ("EEE", "inserted", 6),
    ]
    assert update_and_verify(NEXT_DAY) == []

    with crashing_after_write("incremental_snapshot_coverage"), pytest.raises(Crash):
        update_and_verify(NEXT_DAY, ("2026-04-29", "CCC", 9.0, "GBP", 1.0))
    assert update_and_verify(
        date(2026, 5, 7), ("2026-05-05", "EEE", 2.0, "EUR", 1.0)
    ) == [
        ("AAA", "inserted", 3),
        ("CCC", "inserted", 3),
        ("CCC", "restated", 6),
        ("EEE", "inserted", 3),
        ("EEE", "restated", 2),
    ]

    with crashing_after_write("incremental_snapshot/"), pytest.raises(Crash):
        update_and_verify(date(2026, 5, 9), ("2026-05-01", "CCC", 9.0, "GBP", 1.0))
    assert update_and_verify(
        date(2026, 5, 8), ("2026-05-08", "AAA", 1.0, "USD", 1.0)
    ) == [("AAA", "restated", 1)]
