"""Test benchmark leak detection against brute-force alignment, using synthetic items and documents."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.decontamination import drop_contaminated, find_leaks, smith_waterman
from tallyfolio.llm.queries import benchmark_leaks
from tallyfolio.sources.readers import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = [
    generate_text(1, 30),
    generate_text(2, 16),
    generate_text(3, 120),
    "what is the capital",
    "too short",
    "",
    None,
]


def benchmark(spark, items):
    rows = [
        *enumerate(items),
        *enumerate(items[:1]),
        *((None, text) for text in items[:1]),
    ]
    return with_conflicting_columns(
        create_small_frame(spark, rows, "item_id long, text string")
    )


def reference_alignment(item, passage) -> tuple[int, int]:
    best, row = (0, 0), [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for pos, passage_word in enumerate(passage, start=1):
            row.append(
                max(
                    0,
                    prev_row[pos - 1] + (2 if item_word == passage_word else -1),
                    prev_row[pos] - 1,
                    row[-1] - 1,
                )
            )
            best = max(best, (row[-1], -pos))
    return best[0], -best[1]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_contaminated_texts() -> dict[str, int | None]:
    """Map each generated text to the ID of the benchmark item it leaks, or None if it is clean."""
    first_item, second_item, long_item = (item.split() for item in BENCHMARK_ITEMS[:3])
    snippets = {
        " ".join(first_item): 0,
        "!\n".join(first_item).upper(): 0,
        " ".join(
            "other" if pos % 4 == 3 else word for pos, word in enumerate(first_item)
        ): 0,
        " ".join(
            f"{word} indeed" if pos % 3 == 2 else word
            for pos, word in enumerate(second_item)
        ): 1,
        " ".join(word for pos, word in enumerate(second_item) if pos % 5 != 4): 1,
        " ".join(long_item[50:66]): 2,
        "“What is the capital?”": 3,
        " ".join(first_item[:5]): None,
        " ".join(random.Random(0).sample(first_item, len(first_item))): None,
        "what is the time, too short": None,
    }
    texts = {
        f"{generate_text(10 + n, 40 * n)} {snippet} {generate_text(40 + n, 50)}": snippets[
            snippet
        ]
        for n, snippet in enumerate(snippets)
    }
    return texts | {
        f"{generate_text(9, 5000)} {BENCHMARK_ITEMS[1]}": 1,
        f"{BENCHMARK_ITEMS[1]} {generate_text(8, 200)} {BENCHMARK_ITEMS[1]}": 1,
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    assert smith_waterman(np.array(item), np.array(passage)) == reference_alignment(
        item, passage
    )


def test_finds_best_alignment_for_exact_edited_and_partial_copies(spark):
    item_id_by_text = make_contaminated_texts()
    leaks_df = find_leaks(
        documents(spark, [*item_id_by_text, *EDGE_CASE_TEXTS], repeated=[0]),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "score", "end_word") == [
        (
            doc_id,
            item_id,
            *reference_alignment(tokenize(BENCHMARK_ITEMS[item_id]), tokenize(text)),
        )
        for doc_id, (text, item_id) in enumerate(item_id_by_text.items())
        if item_id is not None
    ]


def test_drops_edited_copy_repeated_across_most_of_corpus(spark, without_broadcasts):
    edited_text = list(make_contaminated_texts())[2]
    input_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(5, 100), *[edited_text] * 200]
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == input_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS) + 1)
    ]


def test_shared_only_is_set_for_shared_instructions_but_not_duplicate_items(spark):
    instruction = generate_text(6, 20)
    duplicate_item = generate_text(7, 20)
    items = [
        *(f"{instruction} {generate_text(100 + n, 15)}" for n in range(30)),
        *[duplicate_item] * 30,
    ]
    leaks_df = find_leaks(
        documents(spark, [instruction, items[4], duplicate_item]),
        benchmark(spark, items),
    )
    rows = collect_sorted_rows(leaks_df, "doc_id", "item_id", "shared_only")
    assert [row[:2] for row in rows if not row[2]] == [
        (1, 4),
        *((2, item_id) for item_id in range(30, 60)),
    ]
    assert [row[:2] for row in rows if row[2]] == [
        (doc_id, n) for doc_id in (0, 1) for n in range(30) if (doc_id, n) != (1, 4)
    ]


def test_detects_passages_and_problems_shared_by_many_items(spark, without_broadcasts):
    passage = generate_text(20, 60)
    problem_words = generate_text(21, 40).split()

    def make_variant(prefix: str) -> str:
        return " ".join(
            f"{prefix}x{pos}" if pos % 10 == 5 else word
            for pos, word in enumerate(problem_words)
        )

    items = [
        *(f"{passage} {generate_text(100 + n, 25)}" for n in range(300)),
        *(make_variant(f"v{n}") for n in range(21)),
    ]
    input_df = documents(
        spark, [passage, make_variant("copy"), generate_text(22, 5000)]
    )
    items = benchmark(spark, items)
    assert collect_sorted_rows(
        find_leaks(input_df, items), "doc_id", "item_id", "score", "end_word"
    ) == [
        *((0, item_id, 120, 60) for item_id in range(300)),
        *((1, item_id, 68, 40) for item_id in range(300, 321)),
    ]
    assert collect_sorted_rows(drop_contaminated(input_df, items), "doc_id") == [(2,)]


def test_common_word_question_is_seeded_despite_rare_shared_passage(spark):
    words = [f"common{n}" for n in range(15)]
    questions = [" ".join(words), *(generate_text(100 + n, 15) for n in range(20))]
    items = [f"{generate_text(20, 60)} {question}" for question in questions]
    leaks_df = find_leaks(
        documents(spark, [questions[0], " ".join(words[::-1] * 50)]),
        benchmark(spark, items),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(0, 0)]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])],
    ids=["no documents", "no items"],
)
def test_empty_tables_have_no_leaks(spark, texts, items):
    assert find_leaks(documents(spark, texts), benchmark(spark, items)).isEmpty()


def test_exact_leaks_in_sample_corpus_match_substring_search(spark, sample_dir):
    data_dir = sample_dir("sf0.01")

    def read_normalized_texts(table_name: str) -> dict[int, str]:
        table = pq.read_table(table_path(data_dir, table_name))
        return {
            key.as_py(): f" {' '.join(tokenize(text.as_py()))} "
            for key, text in zip(table[0], table["text"])
        }

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = sorted(
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    )
    leaks = collect_sorted_rows(
        benchmark_leaks(spark, data_dir), "doc_id", "item_id", "similarity"
    )
    assert [leak[:2] for leak in leaks if leak[2] == 1] == expected != []
    assert min(leak[2] for leak in leaks) > 0.5
