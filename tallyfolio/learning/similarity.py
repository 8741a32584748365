"""Find tickers with highly correlated returns using locality-sensitive hashing (LSH).

Correlation is the cosine similarity of two centred series, so random hyperplanes (Charikar, 2002) usually hash
similar series to the same bits. Three steps avoid an all-pairs comparison: generate candidate pairs from
shared buckets, filter them by the Hamming distance of their sketches, then compute their exact correlation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, xxhash64

from tallyfolio.analytics.series import ReturnMatrix, to_list_array, normalise_rows
from tallyfolio.operators.lookup import Lookup
from tallyfolio.operators.tiling import tiled_join
from tallyfolio.storage.scratch import materialize

_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SEED = 0
# Near duplicates collide in almost every hash table. If a pair collides in a leading table, keep only its first match.
_LEADING_TABLES = 4


@dataclass(frozen=True)
class _LshParams:
    bits: int
    tables: int
    max_differing_bits: int

    @classmethod
    def sized_for(
        cls, num_tickers: int, threshold: float, miss_rate: float
    ) -> _LshParams:
        """Scale the key length with the ticker count to keep buckets small, then add tables to meet the miss rate."""
        bits = max(8, math.ceil(math.log2(max(num_tickers, 1))) + 2)
        mismatch_prob = math.acos(threshold) / math.pi
        tables = math.ceil(
            math.log(miss_rate) / math.log1p(-((1 - mismatch_prob) ** bits))
        )
        five_sigma = 5 * math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        return cls(bits, tables, math.ceil(_SKETCH_BITS * mismatch_prob + five_sigma))


def find_similar_pairs(
    matrix: ReturnMatrix, threshold: float = 0.9, miss_rate: float = 1e-4
) -> DataFrame:
    """Return the ticker pairs whose ``correlation`` is at least ``threshold``.

    Returned correlations are exact. A pair at the threshold is missed with probability ``miss_rate``, and more similar
    pairs less often. Identical series are never missed: they are deduplicated for the search and expanded afterwards.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    fingerprint = concat_ws(
        ":", xxhash64("days", "returns"), xxhash64("returns", "days")
    )
    fingerprinted = matrix.rows.withColumn("fingerprint", fingerprint)
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.min("ticker").alias("leader"), count("*").alias("copies")
    )
    duplicates = Lookup(groups.filter("copies > 1"), ["fingerprint"])
    members = duplicates.join(fingerprinted).withColumn(
        "leader", coalesce("leader", "ticker")
    )
    deduplicated = replace(
        matrix, rows=members.filter("leader = ticker").select(matrix.rows.columns)
    )

    params = _LshParams.sized_for(matrix.tickers, threshold, miss_rate)
    hashed = materialize(_hash_series(deduplicated, params))
    pairs = _with_correlation(_find_candidate_pairs(hashed, params), hashed).filter(
        col("correlation") >= threshold
    )
    if duplicates.size_bytes == 0:
        return pairs
    self_pairs = duplicates.table.selectExpr("leader", "leader", "1d")
    return _expand_to_member_pairs(
        materialize(pairs.union(self_pairs)),
        materialize(members.select("ticker", "leader")),
    )


def _hash_series(matrix: ReturnMatrix, params: _LshParams) -> DataFrame:
    bits, tables = params.bits, params.tables

    def hash_block(_: pa.RecordBatch, series: np.ndarray) -> dict:
        unit_vectors = normalise_rows(series)
        rng = np.random.default_rng(_SEED)

        def project_signs(num_planes: int) -> np.ndarray:
            return (
                unit_vectors @ rng.standard_normal((unit_vectors.shape[1], num_planes))
                > 0
            )

        sketches = np.packbits(project_signs(_SKETCH_BITS), axis=1).view(np.int64)
        buckets = [
            (table << bits) + project_signs(bits) @ (1 << np.arange(bits))
            for table in range(tables)
        ]
        return {
            "series": to_list_array(unit_vectors),
            "sketch": to_list_array(sketches),
            "buckets": to_list_array(np.column_stack(buckets)),
        }

    return matrix.map_blocks(
        hash_block, "series array<double>, sketch array<long>, buckets array<long>"
    )


def _find_candidate_pairs(hashed: DataFrame, params: _LshParams) -> DataFrame:
    def build_join_side(suffix: str) -> DataFrame:
        sketch_exprs = (
            f"sketch[{word}] AS word_{suffix}{word}" for word in range(_SKETCH_WORDS)
        )
        bucket_exprs = (
            f"get(buckets, {table}) AS bucket_{suffix}{table}"
            for table in range(_LEADING_TABLES)
        )
        return hashed.selectExpr(
            "explode(buckets) AS bucket",
            f"ticker AS ticker_{suffix}",
            *sketch_exprs,
            *bucket_exprs,
        )

    hamming_distance = " + ".join(
        f"bit_count(word_a{word} ^ word_b{word})" for word in range(_SKETCH_WORDS)
    )
    shared_buckets = (
        f"if(bucket_a{table} = bucket_b{table}, bucket_a{table}, null)"
        for table in range(_LEADING_TABLES)
    )
    collisions = tiled_join(
        build_join_side("a"), build_join_side("b"), ["bucket"]
    ).filter(f"bucket = coalesce({', '.join(shared_buckets)}, bucket)")
    candidates = collisions.filter(
        f"ticker_a < ticker_b AND {hamming_distance} <= {params.max_differing_bits}"
    )
    return candidates.select("ticker_a", "ticker_b").distinct()


def _with_correlation(candidates: DataFrame, hashed: DataFrame) -> DataFrame:
    for suffix in "ab":
        series = hashed.selectExpr(
            f"ticker AS ticker_{suffix}", f"series AS series_{suffix}"
        )
        candidates = candidates.join(series, f"ticker_{suffix}")
    dot_product = "aggregate(zip_with(series_a, series_b, (a, b) -> a * b), 0d, (total, term) -> total + term)"
    return candidates.selectExpr(
        "ticker_a", "ticker_b", f"least({dot_product}, 1d) AS correlation"
    )


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of group representatives into all pairs of their member tickers."""
    left_expanded = materialize(
        tiled_join(pairs, members.toDF("one", "ticker_a"), ["ticker_a"])
    )
    expanded = tiled_join(
        left_expanded, members.toDF("other", "ticker_b"), ["ticker_b"]
    )
    unique_pairs = expanded.filter("ticker_a <> ticker_b OR one < other")
    return unique_pairs.selectExpr(
        "least(one, other) AS ticker_a",
        "greatest(one, other) AS ticker_b",
        "correlation",
    )
