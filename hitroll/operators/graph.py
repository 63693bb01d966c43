"""Connected components with the alternating large-star / small-star method.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). Edges are rewired, never multiplied:

* large-star: every node u links each larger neighbour to the smallest node of
  its closed neighbourhood;
* small-star: every node u links itself and its smaller neighbours to the
  smallest of them.

Both keep the components and shrink their diameter, so the alternation stops
after O(log^2 n) rounds (logarithmic in practice) with every component a star
around its smallest node. Each round is a few aggregations and joins over the
edge list, which is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.session import cut_lineage

MAX_ROUNDS = 100


def _both_ways(e: DataFrame) -> DataFrame:
    """Undirected edge list as directed pairs (u, v) in both directions, no self-loops."""
    return (
        e.select("u", "v")
        .unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(adj: DataFrame) -> DataFrame:
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _both_ways(adj.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(adj: DataFrame) -> DataFrame:
    low = adj.filter(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("u", F.col("m").alias("v"))
    )
    return _both_ways(linked)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component) for ``nodes`` (column id) and undirected ``edges`` (src, dst).

    component is the smallest id of the node's component; an isolated node is its
    own component.
    """
    adj = cut_lineage(_both_ways(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))))
    size = adj.count()
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(adj)))
        # Both lists are sets; equal sizes and no new edge mean no change.
        nxt_size = nxt.count()
        same = nxt_size == size and nxt.join(adj, ["u", "v"], "left_anti").limit(1).count() == 0
        adj, size = nxt, nxt_size
        if same:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    root = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(root.withColumnRenamed("u", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def shared_member_edges(pairs: DataFrame, member: str, item: str) -> DataFrame:
    """Edges linking members that share an item, without listing all pairs.

    Each item links every one of its members to its smallest member (a star), which
    keeps the same components while emitting one edge per (item, member) instead of
    one per pair of members.
    """
    hub = pairs.groupBy(item).agg(F.min(member).alias("hub"))
    return (
        pairs.join(hub, item)
        .filter(F.col(member) != F.col("hub"))
        .select(F.col(member).alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
