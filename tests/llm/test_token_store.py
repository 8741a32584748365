"""Exact round-trip tests for tokenization, Elias-Fano encoding and the token store."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm import elias_fano
from tallyfolio.llm.queries import stored_token_ids
from tallyfolio.llm.token_store import read_token_store, write_token_store
from tallyfolio.llm.tokenizing import TextEncoder, get_tokenizer_path
from tallyfolio.sources.readers import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, session_settings

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,!'0²", "  "]
FRAGMENTS += ["s", "Word", "é", "e\u0301", "Σ", "İ", "語", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join)
)


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "with a prefix"]
)
def encoders(request):
    """Return a tokenizer and its TextEncoder. Chunking the input would change the prefix variant's output."""
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(request.param.replace("with a prefix", "byte_bpe_50k.json"))
    )
    if request.param == "with a prefix":
        tokenizer.normalizer = normalizers.Prepend("_")
    return tokenizer, TextEncoder(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=150)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=7
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20)).map(sorted),
    st.integers(1, 400),
)
def test_elias_fano_round_trips_sorted_values_with_random_access(values, repeats):
    values = np.repeat(np.array(values, np.uint64), repeats)
    decoder = elias_fano.EliasFano(elias_fano.encode(values))
    permutation = np.random.default_rng(0).permutation(len(values))
    assert len(decoder) == len(values)
    for indexes in (permutation, permutation[:3]):
        assert (decoder.select(indexes) == values[indexes]).all()


def test_encoded_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(1).geometric(1 / 1000, 50_000))
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) <= np.log2(1000) + 2.3
    assert (elias_fano.EliasFano(encoded).select(np.arange(50_000)) == offsets).all()


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1, 2])).select([2])


def reference_token_store(rows: list[tuple], end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    records = []
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )
        records.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return records


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_store_round_trips_documents_in_id_order(spark, tmp_path, end_id):
    multi_block_row = (40, " " * 2_200_000 + generate_text(1, 5000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another"),
        (-(2**63), "first"),
        (2**63 - 1, "last"),
        multi_block_row,
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 10, -7)]
    input_df = with_conflicting_columns(
        create_small_frame(spark, rows, "doc_id long, text string")
    )
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, partition_conf):
        write_token_store(
            input_df, str(tmp_path), get_tokenizer_path("word_bpe_49k.json"), end_id
        )
    expected = reference_token_store(rows, end_id)
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == expected
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path), (3, 44))) == [
        row for row in expected if 3 <= row[0] <= 44
    ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_token_checksums_match_reference(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    ]
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in reference_token_store(rows, end_id=1)
    ]
    assert collect_sorted_rows(stored_token_ids(spark, data_dir)) == expected
