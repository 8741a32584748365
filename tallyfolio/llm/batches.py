"""Helpers for the Arrow batches that a task works through."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20


def iter_slice_bounds(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Cut rows into runs of about ``max_bytes`` of text. A longer text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` is small enough to be expanded to words in memory."""
    for batch in batches:
        for rows in iter_slice_bounds(batch["text"]):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between offsets as binary values, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. Those of text ``i`` lie between ``offsets[i]`` and the next."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, punctuation: str) -> "Words":
        """Lower-case the texts, put ``punctuation`` in place of all but letters and digits, and split at spaces."""
        plain = pc.replace_substring_regex(
            pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM\pN\pZ\s]+", punctuation
        )
        split = pc.utf8_split_whitespace(plain)
        values = split.flatten()
        filled = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(filled), lengths_to_offsets(filled)[split.offsets.to_numpy()]
        )

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WordCache:
    """Applies a costly function of words once to each distinct word. It starts afresh when its memory is used up."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        coded = words.cast(pa.large_string()).dictionary_encode()
        # Probing the few new words with the many known ones builds the smaller hash table.
        found = pc.index_in(self._words, coded.dictionary).fill_null(-1).to_numpy()
        slots = np.full(len(coded.dictionary), -1)
        slots[found[found >= 0]] = np.flatnonzero(found >= 0)
        fresh = coded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(fresh))
        self._words = pa.concat_arrays([self._words, fresh])
        self._values = pa.concat_arrays([self._values, self._compute(fresh)])
        return self._values.take(slots).take(coded.indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._values = self._compute(self._words)
