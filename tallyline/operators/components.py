"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and a chain of n nodes takes about log n steps rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import explode_rows
from tallyline.operators.joins import fits_broadcast, look_up
from tallyline.storage import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `root`, the minimum node in its component."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("peer"),
    )
    edges = edges.filter(F.col("node") != F.col("peer"))
    can_broadcast = fits_broadcast(_symmetrize_edges(edges))
    while not _is_star_forest(edges):
        edges = _large_star(edges, can_broadcast)
        # Materialize before a salted join, which reads its inputs several times.
        edges = materialize(
            _small_star(edges if can_broadcast else materialize(edges), can_broadcast)
        )
    members = _symmetrize_edges(edges).select(
        "node", F.least("node", "peer").alias("root")
    )
    return members.distinct()


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = neighbours.groupBy("node").agg(
        F.min(F.least("node", "peer")).alias("lowest")
    )
    joined = look_up(
        neighbours.filter("peer > node"), min_nodes, ["node"], known_small=can_broadcast
    )
    return joined.select(
        F.col("peer").alias("node"), F.col("lowest").alias("peer")
    ).distinct()


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    src_node = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    joined = look_up(edges, min_nodes, ["node"], known_small=can_broadcast)
    return joined.select(
        src_node.alias("node"), F.col("lowest").alias("peer")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degree = F.count("*").alias("n_peers")
    min_peer = F.min("peer").alias("lowest")
    nodes = _symmetrize_edges(edges).groupBy("node").agg(degree, min_peer)
    return nodes.filter("lowest < node and n_peers > 1").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, peer = F.col("node"), F.col("peer")
    return edges.select(
        explode_rows([{"node": node, "peer": peer}, {"node": peer, "peer": node}])
    )
