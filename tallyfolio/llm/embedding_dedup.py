"""Find near-duplicate vectors using random-projection LSH and a sorted-neighbourhood search.

In each of several passes, a vector's bucket key is the concatenated signs of its projections on random directions
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Sorting by key places similar vectors
together, and each is compared with a sliding window of preceding rows. Verified pairs are unioned across passes.

Only ids and 128-bit sketches are sorted; full vectors are joined in for pairs with a small Hamming distance. A bucket
larger than the window is a hot bucket. Its members are compared exhaustively, in tiles that emit counts rather than
pairs, so two vectors that share a key in any pass are compared regardless of bucket size. Every member of a
hot bucket is also compared with the window of entries on either side of that bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    asc,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyfolio.llm.corpus import DIGEST_COLUMNS, digest
from tallyfolio.llm.grouping import label_components, find_connected_components
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

_SKETCH_COLUMNS = ["sketch_a", "sketch_b"]
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
_RUN_SORT_COLUMNS = [*_SKETCH_COLUMNS, "node"]
# Windows are partitioned by the key without this many low bits, which bounds how much one task has to sort.
_SEGMENT_BITS = 10
_PROJECTED_SCHEMA = "node long, count long, unit array<double>, keys array<long>, sketch_a long, sketch_b long"


@dataclass(frozen=True)
class ProjectionConfig:
    """LSH search parameters. With the defaults, 95% of pairs at cosine 0.95 share a key, and 99.9% of those at 0.98.

    Sliding windows find most remaining pairs in a small table, but fewer as it grows. Unrelated vectors form hot
    buckets once there are more than ``window * 2**bits`` of them, so increase ``bits`` and ``passes`` for billions.
    """

    passes: int = 24
    bits: int = 20
    window: int = 16
    tile: int = 1024
    seed: int = 0


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    projections: ProjectionConfig = ProjectionConfig(),
) -> DataFrame:
    """Return each ``vec_id`` with its degree (``n_links``) and its connected component's minimum id (``component_id``).

    Cosine similarity is computed in double precision, and no pair below ``min_cosine`` is linked. An ``embedding`` that
    is null, empty or zero, or has a null or non-finite element, is never linked, nor are vectors of different
    dimensions. Identical vectors are always linked to each other, as are duplicate rows. A row with a null id is
    never linked, and its ``component_id`` is null.
    """
    vectors = embeddings.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_finite_nonzero = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    is_valid = isnotnull("vec_id") & is_finite_nonzero
    valid_vectors = vectors.filter(is_valid).select("*", *digest("embedding"))

    # Deduplicate identical vectors into a single node.
    aggregations = [
        F.min("vec_id").alias("node"),
        count("*").alias("count"),
        first("embedding").alias("embedding"),
    ]
    distinct_vectors = materialize(
        valid_vectors.groupBy(*DIGEST_COLUMNS).agg(*aggregations)
    )
    project = partial(_project, projections=projections)
    nodes = materialize(
        distinct_vectors.select("node", "count", "embedding").mapInArrow(
            project, _PROJECTED_SCHEMA
        )
    )
    edges = materialize(_build_edges(nodes, min_cosine, projections))

    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    labels = distinct_vectors.join(degrees, "node", "left").join(
        find_connected_components(edges.select("node", "other")), "node", "left"
    )
    labels = labels.select(
        *DIGEST_COLUMNS,
        (col("count") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    labels = Lookup(labels.filter("n_links > 0"), DIGEST_COLUMNS, broadcast=False)
    labelled = labels.join(valid_vectors.drop("embedding"), key_counts=distinct_vectors)
    labelled = labelled.unionByName(
        vectors.filter(~is_valid).select("vec_id"), allowMissingColumns=True
    )
    return labelled.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "vec_id").alias("component_id"),
    )


def _build_edges(
    nodes: DataFrame, min_cosine: float, projections: ProjectionConfig
) -> DataFrame:
    """Build edges from ``node`` to ``other``, with each row's contribution to the node's degree in ``partners``.

    A pair that shares several bucket keys is counted only under the smallest one, to avoid double counting.
    """
    entries = nodes.select("node", *_SKETCH_COLUMNS, explode("keys").alias("key"))
    hot_buckets = Lookup(
        entries.groupBy("key").count().filter(col("count") > projections.window),
        ["key"],
    )
    hot_entries = hot_buckets.join(entries, "inner", key_counts=hot_buckets.table)
    # Windows from outside a hot bucket only reach its boundary rows, so its interior rows can skip the window sort.
    boundary_entries = _select_run_boundaries(hot_entries, projections.window)
    regular_entries = hot_buckets.join(entries, "left_anti", [], hot_buckets.table)
    window_pairs = _pair_window_neighbours(
        regular_entries.unionByName(boundary_entries, allowMissingColumns=True),
        projections.window,
    )
    candidates = window_pairs.filter(_is_within_sketch_distance(min_cosine)).select(
        "node", "key", "near"
    )
    window_edges = _build_window_edges(
        candidates.unionByName(
            _pair_hot_bucket_neighbours(window_pairs, hot_buckets, nodes, min_cosine)
        ),
        nodes,
        min_cosine,
    )

    num_blocks = F.ceil(col("count") / projections.tile)
    block = pmod(xxhash64("node"), num_blocks).alias("block")
    tiled = hot_entries.select(
        "node", "key", block, explode(sequence(lit(0), num_blocks - 1)).alias("facing")
    )
    tiled = tiled.withColumns(
        {"row": least("block", "facing"), "column": greatest("block", "facing")}
    )
    tiles = tiled.join(nodes.drop(*_SKETCH_COLUMNS), "node").groupBy(
        "key", "row", "column"
    )
    hot_bucket_edges = tiles.applyInArrow(
        lambda tile: _build_tile_edges(tile, min_cosine),
        "node long, other long, partners long",
    )
    return window_edges.unionByName(hot_bucket_edges)


def _select_run_boundaries(hot_entries: DataFrame, window_size: int) -> DataFrame:
    """Select the first and last ``window_size`` entries of each hot bucket, without duplicates."""

    def take_first(order: Iterable[Column]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
        return hot_entries.withColumn("place", row_number).filter(
            col("place") <= window_size
        )

    last_entries = take_first(map(desc, _RUN_SORT_COLUMNS)).filter(
        col("count") - col("place") >= window_size
    )
    return (
        take_first(map(asc, _RUN_SORT_COLUMNS)).unionByName(last_entries).drop("place")
    )


def _pair_window_neighbours(entries: DataFrame, window_size: int) -> DataFrame:
    """Pair entries with their window predecessors (``near``). Tiles cover pairs within a hot bucket (non-null ``count``)."""
    segment_window = Window.partitionBy(shiftright("key", _SEGMENT_BITS)).orderBy(
        "key", *_RUN_SORT_COLUMNS
    )
    predecessors = collect_list(struct("node", "key", *_SKETCH_COLUMNS)).over(
        segment_window.rowsBetween(-window_size, -1)
    )
    pairs = entries.withColumn("before", predecessors).select(
        *entries.columns, explode("before").alias("near")
    )
    return pairs.filter(isnull("count") | (col("key") != col("near.key")))


def _pair_hot_bucket_neighbours(
    window_pairs: DataFrame, hot_buckets: Lookup, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Pair hot-bucket members with the bucket's neighbours (``near``) that have a similar sketch and no shared key."""
    directed_pairs = [
        struct(
            col(f"{src_prefix}key").alias("key"),
            col(f"{dst_prefix}node").alias("node"),
            col(f"{dst_prefix}key").alias("at"),
        )
        for src_prefix, dst_prefix in (("", "near."), ("near.", ""))
    ]
    bucket_neighbours = hot_buckets.join(
        window_pairs.select(inline(array(*directed_pairs))),
        "left_semi",
        [],
        hot_buckets.table,
    ).distinct()
    neighbour = struct(
        struct("node", col("at").alias("key"), *_SKETCH_COLUMNS).alias("near"),
        col("keys").alias("its"),
    )
    bucket_neighbours = Lookup(
        bucket_neighbours.join(nodes, "node")
        .groupBy("key")
        .agg(collect_list(neighbour).alias("beside")),
        ["key"],
    )
    entries = nodes.select(
        "node", "keys", *_SKETCH_COLUMNS, explode("keys").alias("key")
    )
    pairs = bucket_neighbours.join(
        entries, "inner", key_counts=hot_buckets.table
    ).select(*entries.columns, inline("beside"))
    return pairs.filter(
        _is_within_sketch_distance(min_cosine) & ~arrays_overlap("keys", "its")
    ).select("node", "key", "near")


def _is_within_sketch_distance(min_cosine: float) -> Column:
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"near.{name}"))) for name in _SKETCH_COLUMNS
    )
    return hamming_distance <= _max_sketch_distance(min_cosine)


def _build_window_edges(
    window_pairs: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    by_pair = window_pairs.groupBy(
        least("node", "near.node").alias("low"),
        greatest("node", "near.node").alias("high"),
    )
    candidates = by_pair.agg(
        F.min(when(col("key") == col("near.key"), col("key"))).alias("met_under")
    )

    def build_join_side(name: str) -> DataFrame:
        return nodes.select(
            col("node").alias(name),
            struct("count", "unit", "keys").alias(f"{name}_node"),
        )

    pairs = candidates.join(build_join_side("low"), "low").join(
        build_join_side("high"), "high"
    )
    products = zip_with("low_node.unit", "high_node.unit", lambda x, y: x * y)
    cosine = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    is_first_match = col("met_under").eqNullSafe(
        array_min(array_intersect("low_node.keys", "high_node.keys"))
    )
    directed_edges = [
        struct(
            col(src).alias("node"),
            col(dst).alias("other"),
            col(f"{dst}_node.count").alias("partners"),
        )
        for src, dst in (("low", "high"), ("high", "low"))
    ]
    return pairs.filter(is_first_match & (cosine >= min_cosine)).select(
        inline(array(*directed_edges))
    )


def _max_sketch_distance(min_cosine: float) -> int:
    """Return the Hamming distance cutoff: six standard deviations above the expected distance at ``min_cosine``."""
    mismatch_prob = acos(min(min_cosine, 1.0)) / pi
    return (
        ceil(
            _SKETCH_BITS * mismatch_prob
            + 6 * sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        )
        + 1
    )


def _build_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Build edges by comparing one block of a hot bucket with another block, or with itself."""
    ids, counts, blocks = (tile[name].to_numpy() for name in ("node", "count", "block"))
    unit_vectors, keys = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(ids), -1)
        for name in ("unit", "keys")
    )
    key, row, column = (tile[name][0].as_py() for name in ("key", "row", "column"))
    left = np.flatnonzero(blocks == row)
    right = np.flatnonzero(blocks == column)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    for earlier_keys in keys.T[keys[0] < key]:
        adjacency &= earlier_keys[left, None] != earlier_keys[right]
    src, dst = np.nonzero(np.triu(adjacency, 1) if row == column else adjacency)
    src, dst = left[src], right[dst]
    degrees = np.bincount(src, counts[dst], len(ids)) + np.bincount(
        dst, counts[src], len(ids)
    )
    star_edges = {
        "node": ids,
        "other": ids[label_components(len(ids), src, dst)],
        "partners": degrees.astype(np.int64),
    }
    return pa.table(star_edges).filter(degrees > 0)


def _project(
    batches: Iterable[pa.RecordBatch], projections: ProjectionConfig
) -> Iterator[pa.RecordBatch]:
    passes = projections.passes
    bits = projections.bits
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            unit_vectors = (
                rows["embedding"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(-1, dim)
            )
            unit_vectors /= np.abs(unit_vectors).max(axis=1, keepdims=True)
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            directions = np.random.default_rng(projections.seed).normal(
                size=(dim, _SKETCH_BITS + passes * bits)
            )
            sketches, signs = np.split(
                unit_vectors @ directions > 0, [_SKETCH_BITS], axis=1
            )
            # Prefix each key with the dimension and pass index so that a single sort covers all passes.
            key_prefixes = (dim * passes + np.arange(passes)) << max(
                bits, _SEGMENT_BITS
            )
            keys = key_prefixes + signs.reshape(-1, passes, bits) @ (
                1 << np.arange(bits)
            )
            columns = {
                "node": rows["node"],
                "count": rows["count"],
                "unit": _to_list_array(unit_vectors),
                "keys": _to_list_array(keys),
            }
            yield pa.record_batch(
                columns
                | dict(
                    zip(_SKETCH_COLUMNS, np.packbits(sketches, axis=1).view(np.int64).T)
                )
            )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
