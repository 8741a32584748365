"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyfolio.llm.batches import (
    WordCache,
    to_binary_array,
    iter_slice_bounds,
    get_text_buffers,
)

_BYTES = np.arange(256)
# Mask of UTF-8 bytes that cannot start a whitespace character. The four excluded bytes start the non-ASCII spaces.
_STARTS_WORD = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,!?;:"))
_SEPARATOR = "0"
_PROBE_TEXT = "It's a  test,\n of 12 words \t in the café;\n\nso don't stop!? Ever... "
_BYTES_PER_CALL = 2048


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary so executors do not need the file. Its size is independent of the data volume."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TextEncoder:
    """Produces the same token ids as running the tokenizer on each full text, without adding special tokens.

    Most tokenizers never merge across the space before a word or the punctuation after it. Texts are split at those
    boundaries and each distinct piece is encoded once, which is several times faster. If splitting changes the token
    ids of a probe text, the encoder falls back to tokenising full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._memo = WordCache(self._encode_pieces)
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._may_cut = self._memo(
            _pretokenize(pa.array([probe]))[0]
        ).flatten().to_pylist() == self._ids(probe)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offset into them."""
        if self._may_cut:
            pieces, piece_offsets = _pretokenize(texts)
            encoded = self._memo(pieces)
            offsets = encoded.offsets.to_numpy()[piece_offsets]
        else:
            encoded = self._encode_each(texts)
            offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        return token_ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.and_(
            pc.starts_with(pieces, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(pieces, 1)),
        )
        parts = [
            self._encode_words(pieces.filter(is_word)),
            self._encode_each(pieces.filter(pc.invert(is_word))),
        ]
        return pa.concat_arrays(parts).take(
            pc.array_sort_indices(pc.array_sort_indices(pc.invert(is_word)))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortise per-call overhead, appending a digit to each word as a delimiter."""
        batches = (
            words[bounds].to_numpy(zero_copy_only=False)
            for bounds in iter_slice_bounds(words, _BYTES_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(
                self._ids(_SEPARATOR.join([*batch, ""])) for batch in batches
            ),
            np.uint32,
        )
        ends = np.flatnonzero(np.isin(token_ids, self._separator))
        if len(ends) != len(words):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(token_ids, ends)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.large_list(pa.uint32())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the pieces and each text's offset into them."""
    data, offsets = get_text_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[_STARTS_WORD[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data[1:]))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )
