"""Test that sequence packing preserves all tokens, limits padding and balances step groups."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfolio.llm.packing import PackingPlan, pack_documents
from tallyfolio.llm.queries import packed_pieces
from tallyfolio.llm.tokenizing import get_tokenizer_path
from tallyfolio.sources.readers import table_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_query_plan

SMALL = PackingPlan(tiers=(4, 8, 16), step_tokens=64)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def test_fills_gaps_from_shorter_tiers_and_splits_only_when_nothing_fits():
    # Each piece is (length, document index, start offset).
    assert list(SMALL.pack([27, 5, 7, 3, 2])) == [
        (16, [(16, 0, 0)]),
        (16, [(11, 0, 16), (5, 1, 0)]),
        (8, [(7, 2, 0), (1, 4, 0)]),
        (4, [(3, 3, 0), (1, 4, 1)]),
    ]
    padded_plan = PackingPlan(tiers=(4, 8, 16), max_padding=1)
    assert list(padded_plan.pack([7, 2])) == [(8, [(7, 0, 0)]), (4, [(2, 1, 0)])]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_each_token_is_packed_once_and_only_last_sequence_needs_padding(lengths):
    sequences = list(SMALL.pack(lengths))
    tokens = [
        (doc_index, start + i)
        for _, pieces in sequences
        for length, doc_index, start in pieces
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0

    groups = list(SMALL.step_groups(sequences))
    assert sorted(sequence for group in groups for sequence in group) == sorted(
        sequences
    )
    assert all(
        len({tier for tier, _ in group}) == 1 and len(group) * group[0].tier <= 64
        for group in groups
    )


def test_step_groups_balance_attention_cost_within_tier():
    plan = PackingPlan()
    lengths = np.random.default_rng(0).lognormal(6, 1.2, 5000).astype(int) + 1
    groups = [
        group
        for group in plan.step_groups(plan.pack(lengths.tolist()))
        if group[0].tier == 1024
    ]
    costs = [sum(sequence.attention_cost() for sequence in group) for group in groups]
    assert len(costs) > 100 and max(costs) <= 1.06 * min(costs)


@pytest.mark.parametrize(
    "settings_given", [{"tiers": ()}, {"tiers": (8, 4)}, {"step_tokens": 100}]
)
def test_rejects_invalid_packing_plans(settings_given):
    with pytest.raises(ValueError):
        PackingPlan(**settings_given)


def test_preserves_token_ids_for_edge_case_long_and_duplicate_rows(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 4000)]
    packed_df = pack_documents(
        documents(spark, texts, repeated=[3]),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    assert "Exchange" not in get_query_plan(packed_df)
    expected = list(map(ids_of, texts))
    sequences = packed_df.collect()
    token_counts = Counter()
    for sequence in sequences:
        token_slices = [
            expected[piece.doc_id][piece.start : piece.start + piece.length]
            for piece in sequence.pieces
        ]
        assert sequence.ids == b"".join(token_slices)
        token_counts.update(
            piece.doc_id for piece in sequence.pieces for _ in range(piece.length)
        )
    assert token_counts == {
        doc_id: len(token_ids) * (2 if doc_id == 3 else 1)
        for doc_id, token_ids in enumerate(expected)
    }
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_table_produces_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    ).isEmpty()


def test_sample_corpus_is_fully_packed_without_gaps(spark, sample_dir, ids_of):
    data_dir = sample_dir("sf0.001")
    rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    expected = {row["doc_id"]: ids_of(row["text"]) for row in rows}
    pieces = packed_pieces(spark, data_dir).collect()
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert (
        max(sequence_lengths.values()) == 1024
        and sum(
            length not in PackingPlan().tiers for length in sequence_lengths.values()
        )
        <= 2
    )
