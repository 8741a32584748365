"""Line signatures and candidate filters for a set-similarity join.

With words in a global order, rarest first, two similar lines must share a word in their short *prefix*, and several in
their somewhat longer *head* (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A line's
signature contains its set size, its prefix and a bitmap of its head. Words are represented as 64-bit hashes.

Spark interprets higher-order function lambdas for every array element, so the ones here are kept short.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    replace,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tallyfolio.functions.keys import file_row_position
from tallyfolio.llm.corpus import digest

LINE_KEY_COLUMNS = ["doc_id", "line_no"]
BITMAP_COLUMNS = ["bits_a", "bits_b"]
_PARITY_COLUMNS = [f"parity_{part}" for part in range(8)]
# Floating-point tolerance for products such as 0.8 * 15, always applied in the direction that keeps a pair.
_EPSILON = 1e-7
_LEVEL_SHIFT = 56
_HEAD_FACTOR = 1.8


def word_set(line: Column) -> Column:
    """Return the hashes of a line's distinct lowercased words, split on spaces, tabs and carriage returns."""
    normalized = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    # Few lines contain either character, and checking first is cheaper than a no-op replace.
    normalized = when(line.contains("\t") | line.contains("\r"), normalized).otherwise(
        line
    )
    hashes = transform(split(lower(normalized), " "), lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for two lines to match, with the bounds and filters derived from it."""

    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def matches(self, left: Column, right: Column) -> Column:
        return array_size(array_intersect(left, right)) >= self._overlap(
            array_size(left), array_size(right)
        )

    def prefix_size(self, size: Column) -> Column:
        """Return the prefix filter length: any match must share at least one of this many leading words."""
        return (size - F.ceil(size * self.threshold - _EPSILON) + 1).cast("int")

    def reach(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching line, given that the overlap starts at ``position``.

        This is the length filter at position 0 and the positional filter at later positions.
        """
        return floor((size - position) * (1 + 1 / self.threshold) + _EPSILON) - size

    def head_size(self, size: Column) -> Column:
        scaled_fraction = ceil(_HEAD_FACTOR * (1 - self.threshold) * 64)
        return least(size, shiftright(size * lit(scaled_fraction).cast("long"), 6) + 4)

    def may_match(self, left: str, right: str) -> Column:
        """Build a filter with no false negatives for two aliased signatures joined on a word. Both need ``reach``."""
        sizes = [col(f"{side}.size") for side in (left, right)]

        def max_shared_words(side: str, other_side: str) -> Column:
            unmatched_counts = [
                f"bit_count({side}.{name} & ~{other_side}.{name})"
                for name in BITMAP_COLUMNS
            ]
            return self.head_size(col(f"{side}.size")) - expr(
                " + ".join(unmatched_counts)
            )

        max_head_overlap = least(
            max_shared_words(left, right), max_shared_words(right, left)
        )
        max_tail_overlap = greatest(*(size - self.head_size(size) for size in sizes))
        within_size_bounds = expr(
            f"(({left}.reach - {right}.size) | ({right}.reach - {left}.size)) >= 0"
        )
        return (
            self._roughly_alike(left, right)
            & within_size_bounds
            & (max_head_overlap + max_tail_overlap >= self._overlap(*sizes))
        )

    def most_differences(self, left: str, right: str) -> Column:
        """Return the maximum symmetric difference size at which two aliased lines still match."""
        sizes = [col(f"{side}.size") for side in (left, right)]
        return sizes[0] + sizes[1] - 2 * self._overlap(*sizes)

    def _roughly_alike(self, left: str, right: str) -> Column:
        """Build a coarse bitmap filter: a match of any size can lack at most a prefix length of head words.

        The other filters imply this one, but it prunes most pairs in a few bitwise operations.
        """
        unmatched_bits = " | ".join(
            f"({left}.{name} & ~{right}.{name})" for name in BITMAP_COLUMNS
        )
        return expr(f"bit_count({unmatched_bits})") <= col(f"{left}.size") * (
            1 - self.threshold
        ) + (1 + _EPSILON)

    def _overlap(self, left_size: Column, right_size: Column) -> Column:
        return (left_size + right_size) * (
            self.threshold / (1 + self.threshold)
        ) - _EPSILON


def compute_line_signatures(
    documents: DataFrame, jaccard: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    """Return each line's ``LINE_KEY_COLUMNS``, word set digest, ``size``, ``prefix`` and ``BITMAP_COLUMNS``."""
    lines = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("masks", _build_rarity_masks(documents, rarity_bits))

    def sort_key(word_hash: Column) -> Column:
        # Masks are never null, but Spark sorts much faster when it knows the key is non-nullable.
        return coalesce(
            col("masks")[_hash_slot(word_hash, rarity_bits)].bitwiseXOR(word_hash),
            lit(0).cast("long"),
        )

    lines = lines.select(
        *LINE_KEY_COLUMNS,
        sort_array(transform(word_set(col("line")), sort_key)).alias("tokens"),
    )

    size = array_size("tokens")
    head = transform(
        F.slice("tokens", 1, jaccard.head_size(size).cast("int")),
        lambda token: F.hash(token),
    )
    lines = lines.select(
        *LINE_KEY_COLUMNS, *digest("tokens"), size.alias("size"), head.alias("head")
    )
    bitmaps = {
        name: expr(
            f"aggregate(head, 0L, (bits, token) -> if(token {comparison} 0, bits | shiftleft(1L, token), bits))"
        )
        for name, comparison in zip(BITMAP_COLUMNS, ("<", ">="))
    }
    return lines.withColumns(
        {"prefix": F.slice("head", 1, jaccard.prefix_size(col("size"))), **bitmaps}
    ).drop("head")


def parity_sketches(word_sets: DataFrame) -> DataFrame:
    """Return ``LINE_KEY_COLUMNS`` and a 512-bit parity sketch of ``words`` per ``place`` in a materialized table."""
    words = word_sets.select(
        "place.*", file_row_position().alias("row"), "words"
    ).select(*LINE_KEY_COLUMNS, "row.*", "words")
    words = words.withColumn("word", explode("words"))
    parities = (
        expr(
            f"bit_xor(if(shiftright(word, 6) & 7 = {part}, shiftleft(1L, int(word & 63)), 0L))"
        ).alias(name)
        for part, name in enumerate(_PARITY_COLUMNS)
    )
    # Each word flips one bit, so group by physical row to keep duplicate rows of a line from canceling out.
    return (
        words.groupBy(*LINE_KEY_COLUMNS, "file", "row")
        .agg(*parities)
        .drop("file", "row")
        .distinct()
    )


def min_symmetric_difference(left: str, right: str) -> Column:
    """Return a lower bound on the symmetric difference from two aliased ``parity_sketches``; shared words cancel."""
    return expr(
        " + ".join(
            f"bit_count({left}.{name} ^ {right}.{name})" for name in _PARITY_COLUMNS
        )
    )


def _build_rarity_masks(documents: DataFrame, rarity_bits: int) -> Column:
    """Build an XOR mask per hash slot that replaces a hash's top byte with the log of the slot's word count.

    Any word order produces the same matches, so slot collisions are harmless. This keeps the corpus-wide counts at a
    fixed size and lets each line's words be sorted locally, without a shuffle.
    """
    if not 8 <= rarity_bits <= 24:
        raise ValueError("rarity_bits must lie between 8 and 24")
    words = documents.select(explode(split("text", "\n")).alias("line"))
    words = words.select(explode(split(lower("line"), " ")).alias("word"))
    # Union the unused slots with the counts rather than the words, so that splitting and counting run in one loop.
    used_slots = words.groupBy(
        _hash_slot(xxhash64("word"), rarity_bits).alias("slot")
    ).count()
    all_slots = documents.sparkSession.range(1 << rarity_bits).withColumn(
        "count", lit(1)
    )
    counts = (
        used_slots.union(all_slots).groupBy("slot").agg(F.sum("count").alias("count"))
    )
    entries = counts.agg(
        expr(
            "sort_array(collect_list(slot * 256 + least(ceil(3 * log2(count)), 127))) AS entries"
        )
    )
    mask = f"shiftleft(entry ^ shiftright(entry, {rarity_bits}), {_LEVEL_SHIFT})"
    return entries.selectExpr(f"transform(entries, entry -> {mask})").scalar()


def _hash_slot(word_hash: Column, rarity_bits: int) -> Column:
    return shiftrightunsigned(word_hash, 64 - rarity_bits)
