"""Near-duplicate document detection with SimHash, using a covering code to join similar fingerprints.

The join uses the anchor-point method of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the
codewords of a Hamming code, so every point is within one bit of exactly one anchor. Replicating a fingerprint to
every anchor within that radius plus the distance threshold covers the nearest anchor of each of its neighbours, so
every matching pair is found exactly once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    shiftrightunsigned,
    when,
)

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.corpus import select_texts, exclude_documents
from tallyfolio.llm.grouping import find_connected_components
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

COVERING_RADIUS = 1
_SEED = 42
_SHINGLES_PER_STEP = 50_000
_MAX_FLIP_PATTERNS = 1_000_000


@dataclass(frozen=True)
class HammingAnchors:
    """A Hamming code with the given number of check bits, applied to fingerprints XOR-folded to the code length.

    Folding never increases Hamming distance. At a threshold of 2, five check bits give 2**26 anchors and 156 replicas
    per fingerprint. Six give 2**57 and 652, which is only worthwhile above roughly 10**10 distinct fingerprints.
    """

    check_bits: int = 5

    @property
    def length(self) -> int:
        return (1 << self.check_bits) - 1

    def point(self, fingerprint: Column) -> Column:
        parts = [
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        ]
        return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
            (1 << self.length) - 1
        )

    def syndrome(self, point: Column) -> Column:
        """Return the XOR of the 1-based positions of the set bits, which is 0 for anchors."""
        checks = range(self.check_bits)
        masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> check & 1)
            for check in checks
        ]
        return sum(
            bit_count(point.bitwiseAND(mask)) % 2 * (1 << check)
            for check, mask in zip(checks, masks)
        )

    def within(self, fingerprints: DataFrame, radius: int) -> DataFrame:
        """Replicate each row once per ``anchor`` within ``radius`` bits of its folded ``fingerprint``."""
        if (
            sum(comb(self.length, weight) for weight in range(radius + 1))
            > _MAX_FLIP_PATTERNS
        ):
            raise ValueError(
                f"a radius of {radius} needs a code with fewer than {self.check_bits} check bits"
            )
        patterns = [
            (
                reduce(xor, positions, 0),
                sum(1 << (position - 1) for position in positions),
            )
            for weight in range(radius + 1)
            for positions in combinations(range(1, self.length + 1), weight)
        ]
        flip_masks = broadcast(
            create_small_frame(
                fingerprints.sparkSession, patterns, "syndrome int, flip long"
            )
        )
        point = self.point(col("fingerprint"))
        replicated = fingerprints.withColumn("syndrome", self.syndrome(point)).join(
            flip_masks, "syndrome"
        )
        return replicated.select(
            *fingerprints.columns, point.bitwiseXOR(col("flip")).alias("anchor")
        )


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    anchors: HammingAnchors = HammingAnchors(),
) -> DataFrame:
    """Return each row's ``doc_id``, its 64-bit ``fingerprint`` as a signed long, and its ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints at most ``max_distance`` bits apart.
    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with too few words is a single shingle. Null or
    blank texts have fingerprint 0 and are matched like any other. Tied bits are 0, and duplicate rows are preserved.
    Rows with a null ``doc_id`` are never matched and have a null ``component_id``.
    """
    fingerprint_rows = partial(_fingerprint_rows, shingle_words=shingle_words)
    texts = select_texts(documents).withColumn("text", col("text").cast("binary"))
    fingerprinted = materialize(
        texts.mapInArrow(fingerprint_rows, "doc_id long, fingerprint long")
    )
    # Deduplicate by fingerprint so that any number of copies becomes a single graph node.
    nodes = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("count")
    )
    nodes = materialize(nodes)
    components = find_connected_components(
        find_near_duplicate_pairs(
            nodes.filter("node IS NOT NULL"), max_distance, anchors
        )
    )
    labels = nodes.join(components, "node", "left").filter(
        "count > 1 OR component IS NOT NULL"
    )
    labels = labels.select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    labelled = Lookup(labels, ["fingerprint"], broadcast=False).join(
        fingerprinted, key_counts=nodes
    )
    component_id = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each ``find_simhash_groups`` group, plus rows with a null id."""
    groups = find_simhash_groups(documents, shingle_words, max_distance)
    return exclude_documents(
        documents, groups.filter("doc_id <> component_id").select("doc_id")
    )


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, anchors: HammingAnchors = HammingAnchors()
) -> DataFrame:
    """Return each ``node`` pair whose distinct ``fingerprint`` values are at most ``max_distance`` bits apart."""
    nearest_anchors = anchors.within(
        nodes.select("fingerprint", "node"), COVERING_RADIUS
    ).toDF("resident", "one", "anchor")
    # Repartition explicitly: the input is tiny before replication, so Spark would otherwise use too few tasks.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = nodes.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    candidates = anchors.within(repartitioned, COVERING_RADIUS + max_distance).join(
        nearest_anchors.hint("shuffle_hash"), "anchor"
    )
    matches = candidates.filter(
        f"resident < fingerprint AND bit_count(resident ^ fingerprint) <= {max_distance:d}"
    )
    return matches.join(nodes, "fingerprint").select("one", col("node").alias("other"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _fingerprint_rows(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )
