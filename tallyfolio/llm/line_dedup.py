"""Remove exact and near-duplicate lines using an exact set-similarity join.

Each line is represented as a set of lowercased words. Lines are self-joined on their rarest words, the filters in
``line_signatures`` prune most candidate pairs, and the rest are verified against their full word sets. Only built-in
Spark functions are used.

One earlier match is enough to mark a line as a duplicate. Each line is therefore compared with the nearest of a few
candidates first, then with progressively larger batches of the lines it shares a word with, stopping once matched.
A sketch of the full word set identifies the nearest candidate and prunes those just below the threshold. Most lines
in a near-duplicate cluster are thus verified only once, but a line is kept only after every candidate is ruled out.
Only frequent words need sketches and batching: all other words produce few pairs, which are enumerated once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyfolio.functions.frames import with_columns_evaluated_once
from tallyfolio.llm.corpus import DIGEST_COLUMNS
from tallyfolio.llm.line_signatures import (
    BITMAP_COLUMNS,
    LINE_KEY_COLUMNS,
    JaccardThreshold,
    min_symmetric_difference,
    compute_line_signatures,
    parity_sketches,
    word_set,
)
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

_FIRST_RANKS = 16
_GROWTH = 256
_UNSKETCHED_SENTINEL = 2**31 - 1


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    rarity_bits: int = 20,
    crowd: int = 1000,
) -> DataFrame:
    """Remove each line whose Jaccard similarity with any earlier line, kept or not, is at least ``threshold``.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` and the full input row as ``document``. Lines are split on
    line feeds and ordered by ``doc_id`` and position. Blank lines and null text are preserved. Rows that share a
    ``doc_id`` are treated as copies of one document and receive the same edits. Rows with a null id have no defined
    order, so they are left unchanged and never cause removals from other rows.

    Word frequencies are counted in ``2**rarity_bits`` hash slots, and ``crowd`` is the minimum number of lines for a
    word to be treated as a hot key. Both affect performance only.
    """
    duplicates = _find_duplicate_lines(
        documents.filter("doc_id IS NOT NULL"),
        JaccardThreshold(threshold),
        rarity_bits,
        crowd,
    )
    duplicates = Lookup(
        duplicates.groupBy("doc_id").agg(
            sort_array(collect_set("line_no")).alias("gone")
        ),
        ["doc_id"],
    )
    joined = duplicates.join(documents.select("doc_id", struct("*").alias("document")))
    text = col("document.text")
    drop_positions = col("gone")
    return joined.select(
        "doc_id",
        when(drop_positions.isNull(), text)
        .otherwise(
            _apply_to_lines(text, lambda lines: _remove_lines(lines, drop_positions))
        )
        .alias("text"),
        coalesce(array_size(drop_positions), lit(0)).alias("n_removed"),
        "document",
    )


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, rarity_bits: int = 20
) -> DataFrame:
    """Apply ``dedup_lines``, update ``n_chars`` if present, and drop documents that become blank as a result."""
    deduped = dedup_lines(documents, threshold, rarity_bits)
    deduped = with_columns_evaluated_once(deduped, edited=col("text")).filter(
        "n_removed = 0 OR edited RLIKE r'\\S'"
    )
    updates = {"text": col("edited")}
    if "n_chars" in documents.columns:
        length = F.length("edited").cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("document.n_chars")
        )
    return deduped.select(
        *(
            updates.get(name, col("document")[name]).alias(name)
            for name in documents.columns
        )
    )


def _find_duplicate_lines(
    documents: DataFrame, jaccard: JaccardThreshold, rarity_bits: int, crowd: int
) -> DataFrame:
    """Return the ``LINE_KEY_COLUMNS`` of each line that matches an earlier one. Keys may appear more than once."""
    signatures = materialize(
        compute_line_signatures(documents, jaccard, rarity_bits)
    ).filter("size > 0")

    # Deduplicate identical word sets by digest. Only the first occurrence proceeds; the rest are flagged in a bitmap.
    block = shiftright("line_no", 6).alias("block")
    line_bit = expr("shiftleft(1L, line_no & 63)")
    duplicate_bitmaps = (
        _find_exact_duplicates(signatures)
        .groupBy("doc_id", block)
        .agg(bit_or(line_bit).alias("copies"))
    )
    bitmap_lookup = Lookup(duplicate_bitmaps, ["doc_id", "block"])
    unique_signatures = bitmap_lookup.join(signatures.select("*", block)).filter(
        zeroifnull("copies").bitwiseAND(line_bit) == 0
    )

    candidates = _find_candidate_entries(
        unique_signatures, _find_hot_words(signatures, crowd), jaccard
    )
    block_lines = bitmap_lookup.table.withColumn(
        "line_no", expr("explode(sequence(block * 64, block * 64 + 63))")
    )
    exact_duplicates = block_lines.filter(
        col("copies").bitwiseAND(line_bit) != 0
    ).select(*LINE_KEY_COLUMNS)
    return exact_duplicates.union(_verify_candidates(documents, candidates, jaccard))


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return the keys of lines with the same word set as an earlier line, without collecting digests in one process."""
    first_occurrences = signatures.groupBy(*DIGEST_COLUMNS).agg(
        F.min(struct(*LINE_KEY_COLUMNS)).alias("first"), count("*").alias("count")
    )
    duplicate_digests = Lookup(
        first_occurrences.filter("count > 1"), DIGEST_COLUMNS, broadcast=False
    )
    joined = duplicate_digests.join(
        signatures.select(*DIGEST_COLUMNS, *LINE_KEY_COLUMNS),
        "inner",
        ["first"],
        key_counts=duplicate_digests.table,
    )
    return joined.filter(struct(*LINE_KEY_COLUMNS) > col("first")).select(
        *LINE_KEY_COLUMNS
    )


def _find_hot_words(signatures: DataFrame, crowd: int) -> Lookup:
    """Return each ``word`` in the prefix of roughly ``crowd`` or more distinct lines, with its estimated ``count``.

    Counts come from a sample of the lines, since estimation errors only affect where the work is done.
    """
    stride = max(crowd // 16, 1)
    sampled = signatures.filter(col(DIGEST_COLUMNS[0]) % stride == 0).select(
        DIGEST_COLUMNS[0], explode("prefix").alias("word")
    )
    estimated_counts = sampled.groupBy("word").agg(
        (count_distinct(DIGEST_COLUMNS[0]) * stride).alias("count")
    )
    return Lookup(estimated_counts.filter(col("count") >= crowd), ["word"])


def _find_candidate_entries(
    signatures: DataFrame, hot_words: Lookup, jaccard: JaccardThreshold
) -> DataFrame:
    """Return one row per line and prefix ``token`` on which it may match another line, in a single pass.

    To avoid join skew, hot words are salted across many odd join keys and their rows bypass the filters. All rows
    for any other word share a single even join key.
    """
    # These columns are never null. Marking them non-nullable lets Spark skip the null checks on every pair.
    non_nullable = signatures.fillna(0, ["line_no", "size", *BITMAP_COLUMNS])
    entries = non_nullable.select(
        *LINE_KEY_COLUMNS,
        "size",
        *BITMAP_COLUMNS,
        posexplode("prefix").alias("position", "word"),
    )
    salt = "if(count IS NULL, 0, hash(doc_id, line_no) & 65535 | 1)"
    join_key = expr(f"shiftleft(coalesce(word, 0) & 4294967295, 16) | {salt}")
    max_match_size = jaccard.reach(col("size"), col("position"))
    entries = hot_words.join(entries, key_counts=hot_words.table)
    entries = entries.select(
        *LINE_KEY_COLUMNS,
        "size",
        *BITMAP_COLUMNS,
        join_key.alias("key"),
        max_match_size.alias("reach"),
    )

    is_hot = expr("a.key & 1 = 1")
    is_other_line = (col("a.doc_id") != col("b.doc_id")) | (
        col("a.line_no") != col("b.line_no")
    )
    join_condition = expr("a.key = b.key") & (
        is_hot | jaccard.may_match("a", "b") & is_other_line
    )
    candidates = entries.alias("a").join(
        entries.alias("b"), join_condition, "left_semi"
    )
    return materialize(
        candidates.withColumn("token", shiftright("key", 16)).drop("key")
    )


def _verify_candidates(
    documents: DataFrame, entries: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the keys of the candidate lines that match an earlier line."""
    token_counts = entries.groupBy("token").agg(
        count("*").alias("count"), F.min("doc_id").alias("first")
    )
    frequent_tokens = Lookup(
        token_counts.filter(col("count") > _FIRST_RANKS), ["token"]
    )
    max_token_count = frequent_tokens.table.agg(F.max("count")).first()[0] or 1
    # Rank each token's entries by hash. The earliest document gets rank 0, since the others are likely to duplicate it.
    rank = when(
        col("doc_id") != col("first"), pmod(xxhash64(*LINE_KEY_COLUMNS), col("count"))
    ).otherwise(0)
    entries = frequent_tokens.join(
        entries, key_counts=frequent_tokens.table
    ).withColumn("crowded", col("count").isNotNull())
    entries = materialize(entries.withColumn("rank", rank).drop("count", "first"))
    word_sets = _load_word_sets(documents, entries)
    keyed_entries = entries.withColumn("place", struct(*LINE_KEY_COLUMNS))
    ranked = keyed_entries.filter("crowded").join(
        parity_sketches(word_sets.filter("crowded")), LINE_KEY_COLUMNS
    )
    ranked, word_sets = materialize(
        ranked.drop(*LINE_KEY_COLUMNS, "crowded")
    ), word_sets.drop("crowded")
    join_condition = expr("a.token = b.token") & jaccard.may_match("a", "b")
    distance = min_symmetric_difference("a", "b")

    # Rare tokens have few lines, so pair them directly. These pairs have no sketch and sort after all sketched pairs.
    rare_entries = entries.filter("NOT crowded")
    later, earlier = (
        struct(*(f"{side}.{name}" for name in LINE_KEY_COLUMNS)) for side in "ab"
    )
    rare_pairs = rare_entries.alias("a").join(
        rare_entries.alias("b"), join_condition & (earlier < later)
    )
    rare_pairs = materialize(
        rare_pairs.select(later.alias("later"), earlier.alias("earlier")).distinct()
    )
    rare_pairs = rare_pairs.withColumn("distance", lit(_UNSKETCHED_SENTINEL))

    def get_candidate_pairs(
        start_rank: int, end_rank: int, matched: DataFrame | None = None
    ) -> DataFrame:
        def exclude_matched(df: DataFrame, key_column: str) -> DataFrame:
            return (
                df
                if matched is None
                else df.join(matched.toDF(key_column), key_column, "left_anti")
            )

        rank_batch = ranked.filter(col("rank").between(start_rank, end_rank - 1))
        is_candidate = (distance <= jaccard.most_differences("a", "b")) & expr(
            "b.place < a.place"
        )
        pairs = (
            exclude_matched(ranked, "place")
            .alias("a")
            .join(rank_batch.alias("b"), join_condition & is_candidate)
        )
        pairs = pairs.withColumn("distance", distance).selectExpr(
            "a.place AS later", "b.place AS earlier", "distance"
        )
        return (
            pairs
            if start_rank
            else pairs.unionByName(exclude_matched(rare_pairs, "later"))
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(word_sets.toDF("earlier", "earlier_words"), "earlier").join(
            word_sets.toDF("later", "words"), "later"
        )
        similar_pairs = pairs.filter(
            jaccard.matches(col("words"), col("earlier_words"))
        )
        return materialize(similar_pairs.selectExpr("later AS place").distinct())

    def get_nearest_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("later").agg(
            F.min(struct("distance", "earlier"))["earlier"].alias("earlier")
        )

    matched = verify_pairs(get_nearest_pairs(get_candidate_pairs(0, _FIRST_RANKS)))
    start_rank, end_rank = 0, _FIRST_RANKS * _GROWTH
    while start_rank < max_token_count:
        pairs = materialize(
            get_candidate_pairs(start_rank, end_rank, matched).distinct()
        )
        if not pairs.isEmpty():
            nearest_matches = verify_pairs(get_nearest_pairs(pairs))
            matched = matched.union(nearest_matches).union(
                verify_pairs(
                    pairs.join(nearest_matches.toDF("later"), "later", "left_anti")
                )
            )
        start_rank, end_rank = end_rank, end_rank * _GROWTH
    return matched.select("place.*")


def _load_word_sets(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each candidate line's key (``place``), ``words``, and whether it has a frequent token (``crowded``)."""
    candidate_lines = entries.groupBy(*LINE_KEY_COLUMNS).agg(
        bool_or("crowded").alias("crowded")
    )
    lines_by_doc = Lookup(
        candidate_lines.groupBy("doc_id").agg(
            expr("collect_list(struct(line_no, crowded)) AS due")
        ),
        ["doc_id"],
    )

    def select_candidate_lines(lines: Column) -> Column:
        return transform(
            "due",
            lambda candidate: candidate.withField(
                "line", get(lines, candidate["line_no"])
            ),
        )

    texts = lines_by_doc.join(documents.select("doc_id", "text"), "inner")
    lines = texts.select(
        "doc_id", inline(_apply_to_lines(col("text"), select_candidate_lines))
    )
    return materialize(
        lines.select(
            struct(*LINE_KEY_COLUMNS).alias("place"),
            word_set(col("line")).alias("words"),
            "crowded",
        )
    )


def _remove_lines(lines: Column, drop_positions: Column) -> Column:
    """Join the lines back into text, omitting those at ``drop_positions``, which must be sorted ascending."""
    starts = array_prepend(transform(drop_positions, lambda position: position + 1), 0)
    ends = array_append(drop_positions, array_size(lines))
    slices = zip_with(
        starts,
        ends,
        lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
    )
    return array_join(flatten(slices), "\n")


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines, splitting the text only once even if the array is referenced in a loop."""
    return transform(array(split(text, "\n")), func)[0]
