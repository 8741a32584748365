"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.embedding_dedup import (
    ProjectionConfig,
    _project,
    find_embedding_groups,
)
from tallyfolio.llm.queries import embedding_components
from tallyfolio.llm.query_sql import EMBEDDING_COMPONENTS_SQL
from tallyfolio.sources.readers import table_path
from tests.llm.support import (
    run_duckdb_query,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_frame(spark, list(rows), "vec_id long, embedding array<double>")
    )


def turned(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def generate_clustered_vectors(rng: np.random.Generator) -> np.ndarray:
    """Generate singletons, small clusters and one cluster with about a third of the rows, plus exact duplicates."""
    centroids = np.repeat(
        rng.normal(size=(304, 32)), [200, 18, 16, 3, *[1] * 300], axis=0
    )
    vectors = turned(centroids, 0.996, rng) * rng.uniform(0.1, 10, (len(centroids), 1))
    return rng.permutation(np.concatenate([vectors, vectors[::7], vectors[[0] * 30]]))


@pytest.mark.parametrize(
    "projections",
    [ProjectionConfig(), ProjectionConfig(window=4, tile=64)],
    ids=["usual", "many tiles"],
)
def test_counts_each_edge_once_in_dense_clusters(spark, projections):
    vectors = generate_clustered_vectors(np.random.default_rng(0))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    groups_df = find_embedding_groups(
        embeddings(spark, enumerate(vectors.tolist())), projections=projections
    )
    assert collect_sorted_rows(groups_df) == [
        (node, adjacency[node].sum() - 1, component_ids[node]) for node in component_ids
    ]


def test_all_vectors_in_hot_bucket_match_neighbours_in_other_buckets(spark):
    rng = np.random.default_rng(3)
    projections = ProjectionConfig(passes=1, bits=10, window=4)
    vectors = turned(np.repeat(rng.normal(size=(1, 32)), 5000, axis=0), 0.99, rng)
    batch = pa.record_batch(
        {"node": range(5000), "count": [1] * 5000, "embedding": vectors.tolist()}
    )
    keys = next(_project([batch], projections))["keys"].flatten().to_numpy()
    buckets = [vectors[keys == key] for key in sorted(np.bincount(keys).argsort()[-3:])]
    selected_vectors = np.concatenate([buckets[0][:1], buckets[1][:30], buckets[2][:1]])
    groups_df = find_embedding_groups(
        embeddings(spark, enumerate(selected_vectors.tolist())), projections=projections
    )
    assert collect_sorted_rows(groups_df) == [
        (0, 30, 0),
        *((node, 31, 0) for node in range(1, 31)),
        (31, 30, 0),
    ]


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    above, below = rng.normal(size=(2, 400, 64))
    vectors = np.concatenate(
        [above, turned(above, 0.95 + 1e-9, rng), below, turned(below, 0.95 - 1e-9, rng)]
    )
    link_counts = np.array(
        collect_sorted_rows(
            find_embedding_groups(embeddings(spark, enumerate(vectors.tolist())))
        )
    )[:, 1]
    assert link_counts[:800].mean() >= 0.98 and not link_counts[800:].any()


def test_invalid_vectors_have_no_matches(spark, without_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(23, [-1.0, -1.0])] * 2
    assert collect_sorted_rows(find_embedding_groups(embeddings(spark, rows))) == [
        *((vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))),
        *[(20, 1, 20), (21, 1, 20), (22, 0, 22), (23, 1, 23), (23, 1, 23)],
    ]


def test_empty_table_has_no_groups(spark):
    assert find_embedding_groups(embeddings(spark, [])).isEmpty()


def test_embedding_components_match_reference_sql(spark, tmp_path):
    vectors = pa.array(
        [None, *generate_clustered_vectors(np.random.default_rng(2))[:200].tolist()],
        pa.list_(pa.float32()),
    )
    data_dir = str(tmp_path)
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        table_path(data_dir, "embeddings"),
    )
    assert_same_rows(
        embedding_components(spark, data_dir),
        run_duckdb_query(EMBEDDING_COMPONENTS_SQL, data_dir, "embeddings"),
    )
