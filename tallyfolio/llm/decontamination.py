"""Detect verbatim, edited or reworded benchmark items in training documents.

Uses the seed-and-extend approach from sequence search. Seeds are the items' rare word n-grams, with rarity estimated
from corpus-wide word counts. A document that contains a seed is joined to the items with that seed, and the
surrounding passage is aligned to each item with the Smith-Waterman algorithm.

Word counts exclude occurrences inside an item's n-gram. Otherwise every leaked copy would inflate the frequency of its
words, and the most heavily leaked items would lose their seeds.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percent_rank,
    pmod,
    product,
    row_number,
    shiftright,
    struct,
    when,
)

from tallyfolio.llm.batches import Words, split_text_batches
from tallyfolio.llm.corpus import document_key, select_texts, exclude_documents
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
_BLOOM_FILTER_BITS = 1 << 26
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_TOTAL_WORDS_KEY = 0
_MAX_LIST_LENGTH = 256
_DOCUMENT_COLUMNS = ("doc_key", "doc_id")
_ALIGNMENT_COLUMNS = ("item_id", "item_words", "score", "end_word", "seed_uses")


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is a seed if its unigram-model probability is at most ``max_seed_chance``,
    regardless of how many items contain it. The ``rarest_share`` of each item's n-grams are always seeds, as are the
    same number of item-specific n-grams (those occurring at most ``max_own_uses`` times in the benchmark). An alignment
    is a leak if it reaches ``min_similarity`` of the item's self-alignment score, or the score of ``enough_words``
    verbatim words. It must also reach the score of ``least_words`` words, or of the whole item if that is shorter.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    max_own_uses: int = 20
    rarest_share: float = 0.25
    min_similarity: float = 0.5
    least_words: int = 7
    enough_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked benchmark ``item_id``.

    ``score`` is the best local alignment score, ``similarity`` its ratio to a verbatim copy's score, and ``end_word``
    the word offset in the document where the alignment ends (the earliest on ties). Case and punctuation are ignored.
    Null and empty texts, items with a null id and items shorter than a seed never match. Duplicate rows count once.
    Documents without an id are also searched, and are reported with a null ``doc_id``.

    ``shared_only`` flags a partial or edited copy found only through seeds common to many items. That text may be
    instruction boilerplate, but could also be a reading passage or a problem with many variants, so it is still a leak.
    """
    return _compute_leaks(documents, benchmark, config).drop("doc_key")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak."""
    return exclude_documents(
        documents, _compute_leaks(documents, benchmark, config).select("doc_key")
    )


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    texts = select_texts(documents).select(document_key(), "*")
    items = select_texts(benchmark, "item_id").filter("item_id IS NOT NULL").distinct()
    items = materialize(
        items.mapInArrow(_extract_item_words, "item_id long, words array<long>")
    )
    seeds = Lookup(_find_rare_seeds(texts, items, config), ["seed"])

    find_hits = partial(
        _find_seed_hits,
        sieve=_broadcast_bloom_filter(seeds.table.select("seed")),
        width=config.seed_words,
    )
    hits = seeds.join(
        texts.mapInArrow(find_hits, _long_fields_ddl("doc_key", "position", "seed")),
        "inner",
    )
    # Hits from the same copy imply roughly the same item start offset, so banding groups them into one passage.
    band = floor((col("position") - col("item_position")) / col("item_words")).alias(
        "band"
    )
    item_hits = hits.select("doc_key", "position", inline("uses"))
    passages = item_hits.groupBy("doc_key", "item_id", band).agg(
        F.min("seed_uses").alias("seed_uses")
    )
    passages = Lookup(items, ["item_id"]).join(materialize(passages), "inner")
    passages = _collect_chunked_lists(
        passages, "doc_key", ["item_id", "band", "words", "seed_uses"], "passages"
    )

    candidates = Lookup(passages, ["doc_key"]).join(texts, "inner")
    alignments = candidates.mapInArrow(
        _align_passages, _long_fields_ddl(*_DOCUMENT_COLUMNS, *_ALIGNMENT_COLUMNS)
    )
    item_length = col("item_words")
    min_match_words = greatest(
        least(item_length * config.min_similarity, lit(config.enough_words)),
        least(item_length, lit(config.least_words)),
    )
    similarity = F.max(col("score") / (MATCH * item_length))
    return (
        alignments.filter(col("score") >= MATCH * min_match_words)
        .groupBy(*_DOCUMENT_COLUMNS, "item_id")
        .agg(
            F.max("score").alias("score"),
            similarity.alias("similarity"),
            F.min(struct(-col("score"), "end_word"))["end_word"].alias("end_word"),
            ((F.min("seed_uses") > config.max_own_uses) & (similarity < 1)).alias(
                "shared_only"
            ),
        )
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and its earliest end position in the passage."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_costs)
    best_scores = np.zeros_like(gap_costs)
    for word in item:
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # The gap penalty is linear, so a cumulative maximum handles all gaps along the row in one pass.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _find_rare_seeds(
    texts: DataFrame, items: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Return each ``seed`` with its occurrences in the items as ``uses``, splitting long lists across rows."""
    keys = ["item_id", "item_words", "item_position", "seed"]
    width = config.seed_words
    ngrams = materialize(
        items.mapInArrow(
            partial(_extract_item_ngrams, width=width), _long_fields_ddl(*keys, "word")
        )
    )
    count_words = partial(
        _count_words,
        sieve=_broadcast_bloom_filter(ngrams.select(explode(array("word", "seed")))),
        width=width,
    )
    word_counts = (
        texts.mapInArrow(count_words, _long_fields_ddl("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = Lookup(word_counts, ["word"])
    total_words = word_counts.table.agg(F.max("count")).first()[0] or 1

    frequency = greatest("count", lit(0.5)) / total_words
    ngrams = (
        word_counts.join(ngrams).groupBy(*keys).agg(product(frequency).alias("chance"))
    )
    ngrams = ngrams.withColumn("seed_uses", count("*").over(Window.partitionBy("seed")))
    # If ranked by probability alone, a rare passage shared by many items would leave their questions without seeds.
    item_specific_first = when(
        col("seed_uses") <= config.max_own_uses, col("chance")
    ).asc_nulls_last()
    item_window = Window.partitionBy("item_id")
    rank = least(
        *(
            percent_rank().over(item_window.orderBy(order))
            for order in ("chance", item_specific_first)
        )
    )
    is_rare = (col("chance") <= config.max_seed_chance) | (
        col("rank") <= config.rarest_share
    )
    rare_ngrams = ngrams.withColumn("rank", rank).filter(is_rare)
    return _collect_chunked_lists(
        rare_ngrams, "seed", [*keys[:-1], "seed_uses"], "uses"
    )


def _collect_chunked_lists(
    df: DataFrame, key: str, fields: list[str], output_column: str
) -> DataFrame:
    """Collect ``fields`` per ``key`` into lists of at most ``_MAX_LIST_LENGTH`` structs, one list per row."""
    row_index = row_number().over(Window.partitionBy(key).orderBy("item_id")) - 1
    chunks = df.withColumn("part", floor(row_index / _MAX_LIST_LENGTH)).groupBy(
        key, "part"
    )
    return chunks.agg(collect_list(struct(*fields)).alias(output_column)).drop("part")


def _long_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a fixed-size (8 MiB) Bloom filter, used to drop most non-benchmark hashes before the shuffle."""
    bit_index = pmod(hashes[0], lit(_BLOOM_FILTER_BITS))
    masks = hashes.select(
        shiftright(bit_index, 6).alias("slot"),
        (bit_index % 64).cast("int").alias("bit"),
    )
    masks = (
        masks.groupBy("slot")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bitset[masks["slot"].to_numpy()] = masks["mask"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(sieve: Broadcast, hashes: np.ndarray) -> np.ndarray:
    bit_index = hashes & _BLOOM_FILTER_BITS - 1
    return (sieve.value[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, each word's index into them, and the text offsets."""
    words = Words.of(texts, punctuation=" ")
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes.view(np.int64), encoded.indices.to_numpy(), words.offsets


def _hash_word_sequences(texts: pa.Array) -> list[np.ndarray]:
    hashes, indexes, offsets = _hash_words(texts)
    return np.split(hashes[indexes], offsets[1:-1])


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    ngrams = np.zeros(max(len(words) - width + 1, 0), np.int64)
    for word_offset in range(width):
        ngrams = (
            ngrams * _HASH_MULTIPLIER + words[word_offset : word_offset + len(ngrams)]
        )
    return ngrams


def _extract_item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = pa.array(_hash_word_sequences(batch["text"]), pa.list_(pa.int64()))
        yield pa.record_batch({"item_id": batch["item_id"], "words": words})


def _extract_item_ngrams(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per word of each item n-gram."""
    for batch in batches:
        words = batch["words"].flatten().to_numpy()
        offsets = batch["words"].offsets.to_numpy().astype(np.int64)
        ngrams = _hash_ngrams(words, width)
        rows, positions, starts = _locate(
            np.arange(len(ngrams)), offsets - offsets[0], width
        )
        key_columns = {
            "item_id": batch["item_id"].take(rows),
            "item_words": np.diff(offsets)[rows],
        }
        key_columns |= {"item_position": positions, "seed": ngrams[starts]}
        for word_offset in range(width):
            yield pa.record_batch(key_columns | {"word": words[starts + word_offset]})


def _count_words(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    """Count benchmark words outside benchmark n-grams, and emit the total word count under ``_TOTAL_WORDS_KEY``."""
    for batch in split_text_batches(batches):
        hashes, indexes, offsets = _hash_words(batch["text"])
        _, _, starts = _locate(
            np.flatnonzero(_might_contain(sieve, _hash_ngrams(hashes[indexes], width))),
            offsets,
            width,
        )
        unmatched_indexes = np.delete(
            indexes, (starts[:, None] + np.arange(width)).ravel()
        )
        passes_filter = _might_contain(sieve, hashes)
        counts = np.append(
            np.bincount(unmatched_indexes, minlength=len(hashes))[passes_filter],
            len(indexes),
        )
        yield pa.record_batch(
            {
                "word": np.append(hashes[passes_filter], _TOTAL_WORDS_KEY),
                "count": counts,
            }
        )


def _find_seed_hits(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes, indexes, offsets = _hash_words(batch["text"])
        ngrams = _hash_ngrams(hashes[indexes], width)
        rows, positions, starts = _locate(
            np.flatnonzero(_might_contain(sieve, ngrams)), offsets, width
        )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(rows),
                "position": positions,
                "seed": ngrams[starts],
            }
        )


def _locate(
    starts: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's row index, position in its text and flat offset, dropping any that cross a text boundary."""
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + width <= offsets[rows + 1]
    return rows[in_bounds], (starts - offsets[rows])[in_bounds], starts[in_bounds]


def _align_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        results = []
        for row, (words, passages) in enumerate(
            zip(_hash_word_sequences(batch["text"]), batch["passages"])
        ):
            for passage in passages:
                item = passage["words"].values.to_numpy()
                band = passage["band"].as_py()
                # The match starts within its band. Pad by one item length on each side to allow for insertions.
                start = max(band - 1, 0) * len(item)
                score, end = smith_waterman(item, words[start : (band + 3) * len(item)])
                item_id = passage["item_id"].as_py()
                seed_uses = passage["seed_uses"].as_py()
                results.append((row, item_id, len(item), score, start + end, seed_uses))
        rows, *alignments = np.array(results, np.int64).T
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _DOCUMENT_COLUMNS}
            | dict(zip(_ALIGNMENT_COLUMNS, alignments))
        )
