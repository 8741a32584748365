"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tallyfolio.llm import line_dedup
from tallyfolio.llm.line_dedup import dedup_lines, drop_repeated_lines
from tallyfolio.llm.line_signatures import (
    JaccardThreshold,
    compute_line_signatures,
    parity_sketches,
)
from tallyfolio.llm.queries import deduplicated_lines
from tallyfolio.llm.query_sql import DEDUPLICATED_LINES_SQL
from tallyfolio.storage.folders import Folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb_query,
    generate_text,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def reference_line_dedup(texts: list[str | None], threshold: str) -> list[tuple]:
    seen_word_sets = []
    result = []
    min_jaccard = Fraction(threshold)
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = set(re.findall(r"[^ \t\r]+", line.lower()))
            if not (
                words
                and any(
                    len(words & other) >= min_jaccard * len(words | other)
                    for other in seen_word_sets
                )
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def generate_near_duplicate_documents(seed: int) -> list[str]:
    """Generate documents with line similarities spanning the thresholds. About a third of lines share a template."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 400).split()
    templates = [
        rng.sample(vocabulary, size)
        for size in (1, 2, 4, 5, 9, 10, 15, 40, 200, 20, 20, 20, 20)
    ]
    templates[-3:] = [templates[-4]] * 3

    def generate_line() -> str:
        words = rng.choice(templates)
        max_edits = len(words) // 5 + 1
        retained_words = rng.sample(
            words, max(len(words) - rng.randint(0, max_edits), 0)
        )
        return " ".join(
            retained_words + rng.sample(vocabulary, rng.randint(0, max_edits))
        )

    return [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(100)
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd", "bits"), [("0.8", 1000, 12), ("0.8", 8, 8), ("0.6", 40, 10)]
)
def test_line_dedup_matches_reference(spark, threshold, crowd, bits, monkeypatch):
    monkeypatch.setattr(line_dedup, "_GROWTH", 3)
    texts = [*EDGE_CASE_TEXTS, *generate_near_duplicate_documents(crowd)]
    result_df = dedup_lines(documents(spark, texts), float(threshold), bits, crowd)
    assert collect_sorted_rows(result_df.drop("document")) == reference_line_dedup(
        texts, threshold
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )


def test_candidate_filters_keep_matches_missing_max_allowed_rare_words(spark):
    texts = []
    for size in range(5, 130):
        words = [f"w{size}x{pos}" for pos in range(size)]
        pair = [" ".join(words), " ".join(words[size // 5 :])]
        texts.append("\n".join(pair if size % 2 else reversed(pair)))
    result_df = dedup_lines(documents(spark, texts), rarity_bits=16)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (doc_id, text.split("\n")[0]) for doc_id, text in enumerate(texts)
    ]


def test_avoids_all_pairs_verification_when_first_line_is_outlier(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{pos}" for pos in range(60)]

    def make_variant(variant_id: int, num_edits: int) -> str:
        return " ".join(
            rng.sample(words, 60 - num_edits)
            + [f"own{variant_id}x{edit}" for edit in range(num_edits)]
        )

    texts = [
        make_variant(0, 6),
        *(make_variant(variant_id, 2 + variant_id % 4) for variant_id in range(1, 400)),
    ]
    input_df = documents(spark, texts)
    pair_counts = []
    original_join = type(input_df).join

    def join_spy(df, other, on=None, how=None):
        if isinstance(on, str) and on == "earlier":
            pair_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(input_df), "join", join_spy)
    assert collect_sorted_rows(
        dedup_lines(input_df, rarity_bits=16).drop("document")
    ) == reference_line_dedup(texts, "0.8")
    assert 0 < sum(pair_counts) < 2 * len(texts)


def test_computes_sketches_only_for_lines_in_hot_buckets(spark, monkeypatch):
    def make_cluster(prefix: str, size: int) -> list[str]:
        return [
            " ".join(
                [*(f"{prefix}x{pos}" for pos in range(30)), f"{prefix}own{member}"]
            )
            for member in range(size)
        ]

    texts = [
        *(
            line
            for cluster_id in range(50)
            for line in make_cluster(f"f{cluster_id}", 3)
        ),
        *make_cluster("large", 40),
    ]
    sketch_counts = []

    def parity_sketches_spy(word_sets_df):
        sketch_counts.append(word_sets_df.count())
        return parity_sketches(word_sets_df)

    monkeypatch.setattr(line_dedup, "parity_sketches", parity_sketches_spy)
    assert collect_sorted_rows(
        dedup_lines(documents(spark, texts), rarity_bits=16).drop("document")
    ) == reference_line_dedup(texts, "0.8")
    assert sketch_counts == [40]


def test_exact_duplicate_lookup_uses_single_sort_merge_join(spark, monkeypatch):
    texts = [*generate_near_duplicate_documents(1), *[generate_text(2, 12)] * 30]
    plans = []
    original_write = Folder.write

    def write_spy(folder, df, **options):
        plans.append(get_query_plan(df))
        original_write(folder, df, **options)

    monkeypatch.setattr(Folder, "write", write_spy)
    result_df = dedup_lines(documents(spark, texts), rarity_bits=8, crowd=8)
    assert collect_sorted_rows(result_df.drop("document")) == reference_line_dedup(
        texts, "0.8"
    )
    assert re.findall(r"(\w+Join) \[digest_high", "".join(plans)) == ["SortMergeJoin"]


def test_finds_exact_duplicates_at_any_position_in_long_document(spark):
    texts = [
        "\n".join(
            "again" if pos in (5, 63, 64, 127, 128, 199) else f"line{pos}"
            for pos in range(200)
        )
    ]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, texts), rarity_bits=8).drop("document")
    ) == reference_line_dedup(texts, "0.8")


def test_preserves_schema_and_drops_only_documents_emptied_by_dedup(
    spark, without_broadcasts
):
    long_text = generate_text(1, 20_000)
    texts = [
        "a b c d\n\nkept",
        "A  b\tc d e\r\nb c d e f\n\na b c d e f",
        "kept\n \nkept",
        None,
        "",
    ]
    texts += [long_text, f"x\n{long_text} y"]
    input_df = documents(spark, texts, repeated=[0]).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    deduplicated_df = drop_repeated_lines(input_df, rarity_bits=8)
    assert deduplicated_df.dtypes == input_df.dtypes
    # A Jaccard similarity of 4/5 just meets the threshold; 4/6 does not.
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_chars", "gone"
    ) == [
        *[(0, texts[0], -1, "gone")] * 2,
        (1, "b c d e f\n", 10, "gone"),
        (3, None, -1, "gone"),
        (4, "", -1, "gone"),
        (5, long_text, -1, "gone"),
        (6, "x", 1, "gone"),
    ]


def test_word_count_lookup_uses_subquery_without_per_row_copy(spark):
    plan = get_query_plan(
        compute_line_signatures(
            documents(spark, ["a"]), JaccardThreshold(0.8), rarity_bits=8
        )
    )
    assert "lambdafunction(coalesce((Subquery" in plan and " AS masks" not in plan


def test_accepts_empty_table_and_rejects_zero_threshold(spark):
    assert dedup_lines(documents(spark, []), rarity_bits=8).isEmpty()
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), threshold=0)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    assert_same_rows(
        deduplicated_lines(spark, data_dir),
        run_duckdb_query(DEDUPLICATED_LINES_SQL, data_dir, "documents"),
    )
