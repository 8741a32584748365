"""Pack documents into training sequences of several context sizes.

Each document is split into full windows of the longest size plus a remainder, and each piece is assigned to the
shortest tier it fits. Tiers are packed longest first, and leftover space is filled with pieces from shorter tiers.
Each tier's sequences are then distributed into step groups of equal token count and similar attention cost. See Yao
et al., "Hierarchical Balance Packing" (2025).

Each task packs its own partition in pools of a few million tokens. This leaves one partially filled sequence per
pool, but avoids shuffling any text or tokens.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, count, groupby
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfolio.llm.batches import split_text_batches
from tallyfolio.llm.corpus import select_texts
from tallyfolio.llm.tokenizing import TextEncoder, broadcast_tokenizer

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "step_group": pa.int64(),
        "tier": pa.int32(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)
_ID_BITS_PER_TASK = 33
_get_length = attrgetter("length")


class Piece(NamedTuple):
    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    tier: int
    pieces: list[Piece]

    def attention_cost(self) -> int:
        """Return the sum of squared piece lengths, since attention is quadratic and never crosses piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


@dataclass(frozen=True)
class PackingPlan:
    """Sequence packing configuration.

    ``tiers`` lists the context sizes in ascending order. A step group holds at most ``step_tokens`` tokens. When no
    whole piece fits, a gap of up to ``max_padding`` is left as padding, and a larger one is filled by splitting a piece.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 32_768
    max_padding: int = 0
    pool_tokens: int = 4_000_000

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("a step must hold a sequence of the longest tier")

    def tier_of(self, length: int) -> int:
        return self.tiers[bisect_left(self.tiers, length)]

    def pack(self, lengths: Iterable[int]) -> Iterator[PackedSequence]:
        """Pack documents of the given lengths, longest tier first. Pieces reference documents by index."""
        max_length, pending = self.tiers[-1], []
        for doc_index, length in enumerate(lengths):
            for start in range(0, length - max_length + 1, max_length):
                yield PackedSequence(max_length, [Piece(max_length, doc_index, start)])
            if remainder := length % max_length:
                pending.append(Piece(remainder, doc_index, length - remainder))
        # Once sorted by length, the list acts as the per-tier queues concatenated in order.
        pending.sort()
        while pending:
            longest_piece = pending.pop()
            tier = self.tier_of(longest_piece.length)
            yield PackedSequence(
                tier, [longest_piece, *self._fill(tier - longest_piece.length, pending)]
            )

    def step_groups(
        self, sequences: Iterable[PackedSequence]
    ) -> Iterator[list[PackedSequence]]:
        """Sort each tier's sequences by attention cost and assign them to groups in snake order to balance the load."""
        for tier, tier_sequences in groupby(sequences, attrgetter("tier")):
            by_cost = sorted(tier_sequences, key=PackedSequence.attention_cost)
            n_groups = ceil(len(by_cost) / (self.step_tokens // tier))
            for group_index in range(n_groups):
                yield by_cost[group_index :: 2 * n_groups] + by_cost[
                    2 * n_groups - 1 - group_index :: 2 * n_groups
                ]

    def _fill(self, gap: int, pending: list[Piece]) -> Iterator[Piece]:
        """Greedily fill the gap with the longest pending pieces that fit, then split the shortest one if needed."""
        while n_fitting := bisect_right(pending, gap, key=_get_length):
            piece = pending.pop(n_fitting - 1)
            gap -= piece.length
            yield piece
        if pending and gap > self.max_padding:
            piece = pending.pop(0)
            insort(
                pending, Piece(piece.length - gap, piece.document, piece.start + gap)
            )
            yield piece._replace(length=gap)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    plan: PackingPlan = PackingPlan(),
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack the token ids so that each is in exactly one piece.

    Returns one row per sequence: ``sequence_id``, ``step_group``, ``tier``, unpadded ``ids`` (little-endian 32-bit)
    and ``pieces``. A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total, and begins at ``offset`` in the sequence. Sequence and group ids are unique but not
    consecutive.

    Null or empty text is encoded as just ``end_id``, duplicate rows are each packed, and ties are broken by ``doc_id``.
    A null ``doc_id`` is preserved in its pieces. Documents share sequences only within a partition, so repartition
    first to mix sources that are stored separately.
    """
    # Sort so that packing is deterministic across task retries, regardless of input row order.
    sorted_texts = select_texts(documents).sortWithinPartitions("doc_id", "text")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    pack = partial(_pack_partition, tokenizer=tokenizer, end_id=end_id, plan=plan)
    return sorted_texts.mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    plan: PackingPlan,
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << _ID_BITS_PER_TASK
    sequence_ids = count(first_id)
    group_ids = count(first_id)
    for pool in _iter_document_pools(
        batches, TextEncoder(tokenizer.value), end_id, plan.pool_tokens
    ):
        for group, group_id in zip(
            plan.step_groups(plan.pack(pool.lengths)), group_ids
        ):
            rows = [
                {
                    "sequence_id": next(sequence_ids),
                    "step_group": group_id,
                    **pool.row(sequence),
                }
                for sequence in group
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


class _DocumentPool:
    """A buffer of tokenized documents that are packed together."""

    def __init__(self, parts: list[tuple[list[int | None], np.ndarray, np.ndarray]]):
        doc_ids, lengths, token_ids = zip(*parts)
        self._doc_ids = list(chain.from_iterable(doc_ids))
        self._ids = np.concatenate(token_ids)
        self.lengths = np.concatenate(lengths).tolist()
        self._starts = list(accumulate(self.lengths, initial=0))

    def row(self, sequence: PackedSequence) -> dict:
        pieces, token_ids = [], []
        offsets = accumulate(map(_get_length, sequence.pieces), initial=0)
        for (length, doc_index, start), offset in zip(sequence.pieces, offsets):
            pieces.append(
                (
                    self._doc_ids[doc_index],
                    start,
                    length,
                    self.lengths[doc_index],
                    offset,
                )
            )
            pool_offset = self._starts[doc_index] + start
            token_ids.append(self._ids[pool_offset : pool_offset + length])
        return {"tier": sequence.tier, "pieces": pieces, "ids": b"".join(token_ids)}


def _iter_document_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[_DocumentPool]:
    parts, n_tokens = [], 0
    for batch in split_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        parts.append((batch["doc_id"].to_pylist(), np.diff(offsets), token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= pool_tokens:
            pool = _DocumentPool(parts)
            parts = []
            n_tokens = 0
            yield pool
    if parts:
        yield _DocumentPool(parts)
