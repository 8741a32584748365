"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of the longest path, and the edge count never exceeds that of the input. Each step is a
per-node minimum and a lookup, so the edges of a high-degree node are never concentrated in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize


def connected_components(edges: DataFrame, broadcast: bool = True) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``. The minimum nodes themselves are omitted.

    ``edges`` must have two non-null columns of the same orderable type. ``broadcast=False`` forces shuffle
    joins even for a small graph.
    """
    edges = materialize(_orient_edges(edges.toDF("one", "other"), "one", "other"))
    while True:
        neighbours = edges.toDF("node", "neighbour").union(edges.select("low", "high"))
        min_lookup = Lookup(_min_neighbours(neighbours), ["node"], broadcast)
        if min_lookup.table.filter("unsettled").isEmpty():
            return edges.toDF("node", "component")
        edges = materialize(_small_star(_large_star(edges, min_lookup), broadcast))


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the ``high`` to the ``low`` node, dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    return oriented.filter("high <> low").distinct()


def _min_neighbours(neighbours: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours, and flag nodes that have not converged.

    In a converged star, a node with a smaller neighbour has no other neighbours.
    """
    return neighbours.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("least"),
        ((F.min("neighbour") < col("node")) & (count("*") > 1)).alias("unsettled"),
    )


def _large_star(edges: DataFrame, min_lookup: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return min_lookup.join(edges.toDF("high", "node"), "inner").selectExpr(
        "high", "least AS low"
    )


def _small_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_lookup = Lookup(
        edges.groupBy("high").agg(F.min("low").alias("least")), ["high"], broadcast
    )
    return _orient_edges(
        min_lookup.join(edges, "inner").select("low", "least").union(min_lookup.table),
        "low",
        "least",
    )
