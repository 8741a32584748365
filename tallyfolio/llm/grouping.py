"""Group near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfolio.operators.components import connected_components

_EDGES_PER_STEP = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its ``component``, omitting those root nodes themselves.

    ``edges`` has two long columns. Near duplicates are densely connected, so each task first contracts its local edges
    to star graphs. This leaves fewer edges and shorter paths for the distributed contraction.
    """
    star_edges = edges.toDF("one", "other").mapInArrow(
        _contract_batches, "one long, other long"
    )
    return connected_components(star_edges, broadcast=False)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _EDGES_PER_STEP:
            yield _contract_edges(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _contract_edges(pa.concat_batches(pending))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([edges["one"], edges["other"]]), return_inverse=True
    )
    return pa.record_batch(
        {
            "one": ids,
            "other": ids[label_components(len(ids), *endpoints.reshape(2, -1))],
        }
    )
