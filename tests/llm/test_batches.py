"""The helpers that tasks use on their batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfolio.llm.batches import WordCache, Words, iter_slice_bounds
from tallyfolio.llm.grouping import label_components
from tests.llm.support import reference_connected_components


def test_slices_cover_every_row_once_and_never_cut_a_text():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dddddddd", "e"])
    assert list(iter_slice_bounds(texts, max_bytes=10)) == [
        slice(0, 3),
        slice(3, 6),
        slice(6, 7),
    ]
    assert list(iter_slice_bounds(texts[:0])) == []


def test_words_lose_their_case_and_punctuation():
    words = Words.of(
        pa.array(["skipped", " “Él” re-did\u00a0it. ", None, "?!", "x2"])[1:],
        punctuation=" ",
    )
    assert words.values.to_pylist() == ["él", "re", "did", "it", "x2"]
    assert words.owners().tolist() == [0, 0, 0, 0, 3]


def test_a_memo_computes_each_word_once_until_it_is_full():
    asked = []

    def lengths(words: pa.Array) -> pa.Array:
        asked.extend(words.to_pylist())
        return pc.utf8_length(words)

    memo = WordCache(lengths, max_bytes=100)
    for words in (["a", "bb", "a"], [], ["bb", "c" * 100], ["a"]):
        assert memo(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert asked == ["a", "bb", "c" * 100, "a"]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_local_components_equal_a_search(links):
    one, other = np.array(links, int).reshape(-1, 2).T
    assert dict(
        enumerate(label_components(31, one, other))
    ) == reference_connected_components(range(31), links)
