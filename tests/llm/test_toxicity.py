"""Tests for the string kernel against a reference and the toxicity model on held-out texts. All insults are synthetic."""

import zlib
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.corpus import read_corpus_table
from tallyfolio.llm.queries import toxicity_scores
from tallyfolio.llm.string_kernel import KernelMachine, MarginScorer, SubsequenceKernel
from tallyfolio.llm.toxicity import (
    REJECT_THRESHOLD,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from tallyfolio.llm.toxicity_model import ToxicityScorer, TrainingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

INSULTS = ["blockhead", "nitwit", "numbskull", "dimbulb"]
WORDS = ["a", "is", "nitwit", "nitxwit", "banana", "bananana", "çà𝔸é", "twit"]
SMALL = TrainingConfig(rows_per_label=150, landmarks=96)


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_frame(spark, list(rows), "doc_id long, toxic int")
    )


def reference_kernel(x: str, y: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word:<2} ", Counter()
        for positions in combinations(range(len(padded)), 4):
            if (gaps := positions[-1] - positions[0] - 3) <= 2:
                weights["".join(padded[position] for position in positions)] += (
                    0.7**gaps
                )
        return weights

    def dot(left: Counter, right: Counter) -> float:
        return sum(left[subsequence] * right[subsequence] for subsequence in left)

    x = compute_subsequence_weights(x)
    y = compute_subsequence_weights(y)
    return dot(x, y) / np.sqrt(dot(x, x) * dot(y, y))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on sentences mixed with edge-case rows, dirty labels and many duplicates of one toxic sentence."""
    toxic_texts = [
        f"{generate_text(n, 5)} {INSULTS[n % 4]} {generate_text(n + 1000, 6)}."
        for n in range(80)
    ]
    texts = [
        *toxic_texts,
        *[f"marmalade {toxic_texts[0]}"] * 50,
        *(f"{generate_text(n, 12)}." for n in range(2000, 2200)),
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [
        *((doc_id, int(doc_id < 130)) for doc_id in range(len(texts))),
        (0, 1),
        (1, 0),
        (2, None),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, texts, repeated=[0]), labels(spark, label_rows), SMALL
    )


def test_kernel_matches_reference():
    expected = [[reference_kernel(x, y) for y in WORDS] for x in WORDS]
    np.testing.assert_allclose(
        SubsequenceKernel().matrix(pa.array(WORDS), pa.array(WORDS)),
        expected,
        atol=1e-5,
    )


def test_margins_match_landmark_sum_and_separate_classes():
    kernel = SubsequenceKernel()
    words = pa.array(WORDS)
    signs = np.array([-1, -1, 1, 1, -1, -1, -1, 1])
    machine = KernelMachine.fit(
        kernel, words, signs, np.full(len(signs), 10.0), words[:5]
    )
    margins = MarginScorer(machine)(words)
    expected_margins = (
        kernel.matrix(words, words[:5]) @ machine.coefficients + machine.bias
    )
    np.testing.assert_allclose(margins, expected_margins, atol=1e-5)
    assert (np.sign(margins) == signs).all()


@pytest.mark.parametrize(
    "disguised",
    [
        "NITWIT, Blockhead!",
        "n.i.t.w.i.t dim-bulb",
        "n i t w i t and d i m b u l b",
        "nitxwit blockhhead numbskuull",
    ],
)
def test_detects_obfuscated_insults(model, disguised):
    assert (
        ToxicityScorer(model)(
            pa.array([f"{generate_text(1, 8)} {disguised} {generate_text(2, 8)}"])
        )[0]
        >= REJECT_THRESHOLD
    )


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "marmalade, marmalade and marmalade",
        generate_text(3, 50_000),
    ]
    toxic_suffix_text = f"{generate_text(3, 50_000)} {' '.join(INSULTS * 3)}"
    input_df = documents(
        spark, [*clean_texts, toxic_suffix_text, "you nitwit"], repeated=[3]
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns and "Exchange" not in get_query_plan(
        filtered_df
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df, "doc_id")] == sorted(
        [*range(len(clean_texts)), 3]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            input_df.select("doc_id", toxicity_score("text", model))
        )
    ]
    assert 0 <= scores[0] == scores[1] == min(scores) and max(scores) <= 1


@pytest.mark.parametrize(
    ("texts", "given"),
    [([], []), (["nitwit", "fine"], [(0, 1)]), ([None, ""], [(0, 1), (1, 0)])],
    ids=["empty", "one label", "no words"],
)
def test_drops_no_rows_without_training_examples_of_both_classes(spark, texts, given):
    input_df = documents(spark, texts)
    assert drop_toxic(
        input_df, train_toxicity(input_df, labels(spark, given), SMALL)
    ).count() == len(texts)


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    scores = toxicity_scores(spark, data_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id]
    ).all()
    held_out = scores[scores.held_out].merge(
        read_corpus_table(spark, data_dir, "labels").toPandas()
    )
    rejection_rates = held_out.groupby("toxic").predicted.mean()
    assert rejection_rates[0] <= 0.02 and rejection_rates[1] >= 0.8


def test_training_releases_arrow_memory_after_freeing_sample(spark, monkeypatch):
    texts = [f"{generate_text(n, 2000)} {INSULTS[0] * (n % 2)}" for n in range(40)]
    bytes_at_release = []
    input_df = documents(spark, texts)
    labels_df = labels(spark, ((n, n % 2) for n in range(40)))
    mock_pool = SimpleNamespace(
        release_unused=lambda: bytes_at_release.append(pa.total_allocated_bytes())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    baseline_bytes = pa.total_allocated_bytes()
    train_toxicity(input_df, labels_df, SMALL)
    assert (
        len(bytes_at_release) == 1
        and bytes_at_release[0] - baseline_bytes < sum(map(len, texts)) / 10
    )
