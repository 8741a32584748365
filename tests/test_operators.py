"""Tests for the general-purpose operators against brute-force references and under key skew."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyfolio.functions.dates import count_weekdays_between
from tallyfolio.functions.frames import create_small_frame
from tallyfolio.operators import lookup
from tallyfolio.operators.as_of import AsOfLookup
from tallyfolio.operators.components import connected_components
from tallyfolio.operators.history import build_version_history
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.spelling import suggest_codes
from tallyfolio.operators.tiling import tiled_join
from tallyfolio.operators.timeseries import prune_to_matching_dates
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed_rows(spark):
    """Return 6,000 rows, half of them identical, including some null and unmatched keys."""
    return spark.range(6000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 301, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed_rows, without_broadcasts, how):
    lookup_df = spark.range(250).selectExpr("id AS key", "string(id) AS label")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(skewed_rows, how),
        skewed_rows.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("counts_are_known", [False, True])
def test_salted_lookup_spreads_identical_rows_across_partitions(
    spark, skewed_rows, without_broadcasts, counts_are_known
):
    key_counts = skewed_rows.groupBy("key").count() if counts_are_known else None
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = Lookup(spark.range(301).toDF("key"), ["key"]).join(
            skewed_rows, "inner", key_counts=key_counts
        )
        assert_same_rows(joined_df, skewed_rows.dropna())
        assert get_max_partition_rows(joined_df) < 1200


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed_rows):
    def get_join_plan(label_length: int) -> str:
        lookup_df = spark.range(100).selectExpr(
            "id AS key", f"repeat('x', {label_length}) AS label"
        )
        return get_query_plan(Lookup(lookup_df, ["key"]).join(skewed_rows))

    with session_settings(spark, {lookup.BROADCAST_BYTES: "100000"}):
        assert "SortMergeJoin" not in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(10_000)


def test_tiled_join_matches_plain_join_and_spreads_hot_key(spark):
    left_df = spark.range(600).selectExpr(
        "id AS one", "if(id < 300, 0, id % 50) AS key"
    )
    right_df = spark.range(500).selectExpr(
        "id AS other", "if(id < 200, 0, id % 70 + 10) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert get_max_partition_rows(joined_df) < 300 * 200 / 5


def test_connected_components_handles_long_chains_and_large_hubs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 1200)
    chain_nodes = nodes[:300]
    hub_nodes = nodes[300:900]
    other_nodes = nodes[900:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((hub_nodes[0], node) for node in hub_nodes),
    ]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(200)
    ] * 2

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(
                create_small_frame(spark, edges, "one long, other long")
            )
        )
        == expected
    )


@pytest.mark.parametrize("change_rate", [0.004, 0.5])
def test_version_history_merges_versions_across_segments(spark, change_rate):
    rng, rows, expected = random.Random(3), [], []
    for key, count in {"hot": 1500, "single": 1, "usual": 30}.items():
        states = itertools.accumulate(rng.random() < change_rate for _ in range(count))
        key_rows = [
            (key, index // 200, index, state % 2) for index, state in enumerate(states)
        ]
        starts = [
            next(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[3])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        for version, (start, end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, version, start[3], start[1], end, end is None))
        rows += key_rows
    rng.shuffle(rows)
    with session_settings(spark, NO_COALESCE_CONF):
        observations_df = create_small_frame(
            spark, rows, "key string, time int, serial int, value int"
        )
        assert (
            collect_sorted_rows(
                build_version_history(
                    observations_df, "key", "time", "serial", ["value"]
                )
            )
            == expected
        )


def test_suggest_codes_returns_first_known_code_within_one_edit(spark):
    letters = "AÉＡ𝔸"
    words = [
        "".join(word)
        for length in range(5)
        for word in itertools.product(letters, repeat=length)
    ]
    known_codes = set(random.Random(4).sample(words, 25))

    def get_expected_suggestion(code: str) -> str | None:
        code = code.strip()
        edits = {
            code[:index] + letter + code[index + removed :]
            for index, removed, letter in itertools.product(
                range(len(code) + 1), (0, 1), ["", *letters]
            )
        }
        return code if code in known_codes else min(edits & known_codes, default=None)

    input_codes = [f"\t{word} " if word in known_codes else word for word in words]
    dfs = [
        create_small_frame(spark, [(code,) for code in codes], "code string")
        for codes in (input_codes, known_codes)
    ]
    assert dict(suggest_codes(*dfs, "code").collect()) == {
        code: get_expected_suggestion(code) for code in input_codes
    }


def test_suggest_codes_matches_long_input_and_known_codes_without_truncation(spark):
    long_code = "".join(random.Random(5).choices("ABÉ", k=50_000))
    single_edits = [
        long_code[1:],
        long_code + "X",
        long_code[:3125] + "X" + long_code[3125:],
        long_code[:-1] + "X",
    ]
    expected = dict.fromkeys(single_edits, long_code) | {
        f"X{long_code}X": None,
        "Z" * 50_000: None,
        "AB": "ABC",
    }
    dfs = [
        create_small_frame(spark, [(code,) for code in codes], "code string")
        for codes in (expected, [long_code, "ABC"])
    ]
    assert dict(suggest_codes(*dfs, "code").collect()) == expected


def test_as_of_lookup_stores_only_observations_regardless_of_gaps(spark):
    days = [
        date(205, 1, 1),
        *(date(2025, 1, day) for day in (1, 2, 9, 20)),
        date(9999, 12, 30),
    ]
    observations = [("USD", day, float(index)) for index, day in enumerate(days)] + [
        ("GBP", days[2], 9.0)
    ]
    quotes = AsOfLookup(
        create_small_frame(spark, observations, "code string, date date, rate double"),
        "code",
    )
    assert quotes.series.size_bytes < 1000

    lookup_keys = {
        (code, day + timedelta(offset))
        for code in ("USD", "GBP", "CHF")
        for day in days
        for offset in (-1, 0, 1)
    }
    joined_df = quotes.join(
        create_small_frame(spark, list(lookup_keys), "code string, date date"), "quote"
    )
    assert collect_sorted_rows(joined_df, "code", "date", "quote.rate") == [
        (
            code,
            day,
            max(
                (
                    rate
                    for quote_code, quote_date, rate in observations
                    if quote_code == code and quote_date <= day
                ),
                default=None,
            ),
        )
        for code, day in sorted(lookup_keys)
    ]


def test_count_weekdays_between_matches_numpy(spark):
    starts = [
        first + timedelta(offset)
        for first in (date(1969, 12, 20), date(2025, 2, 24))
        for offset in range(7)
    ]
    date_ranges = [
        (start, start + timedelta(length))
        for start in starts
        for length in range(1, 25)
    ]
    counts_df = create_small_frame(spark, date_ranges, "a date, b date").withColumn(
        "days", count_weekdays_between(col("a"), col("b"))
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (a, b, np.busday_count(a + timedelta(1), b)) for a, b in date_ranges
    )


def test_date_pruning_applies_to_few_dates_and_is_skipped_for_many(spark):
    history_df = spark.range(2000).selectExpr("date_from_unix_date(int(id)) AS date")
    assert [
        prune_to_matching_dates(history_df, history_df.limit(num_days)).count()
        for num_days in (0, 3, 1500)
    ] == [0, 3, 2000]
