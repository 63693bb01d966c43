"""Nearest neighbours by cosine over a sharded vector graph.

Of equal vectors only the rows with the smallest ids are kept, as no other can be among the
nearest; so a vector that very many rows share costs no more than any other. Vectors are
dealt out by a hash to shards of bounded size. Each shard builds its own graph, in which all
vectors of about one direction are a single node, and every query searches every shard. All
vectors of the nodes that it finds are scored in double precision as they were given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitroll.llm import vector_graph
from hitroll.llm.shared import written

NEIGHBOURS = 5
#: Distinct vectors of one graph, and queries that search it at a time.
SHARD_VECTORS, BLOCK_QUERIES = 8_192, 16_384
#: Nodes that a query keeps in view.
QUERY_BEAM = 128
#: Nodes of a shard whose vectors are scored for each neighbour wanted.
RESCORED = 3
#: Directions are one if their unit vectors' parts are equal in multiples of this.
SAME = 1e-3


def _usable(vector: str):
    """Vectors with a direction: no null, infinite or undefined part, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda v: v != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small parts stay in range.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row for each shard: its vectors, their rows' smallest ids, and the graph."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & _usable("vector"))
    # A query may be one of the rows itself, so one more than wanted is kept.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    nodes = rows.withColumn("rank", rank).filter(F.col("rank") <= neighbours + 1)
    nodes = written(nodes.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "distinct-vectors")
    shards = nodes.count() // SHARD_VECTORS + 1
    placed = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("size"), "ids", "vector")

    def build(table: pa.Table) -> pa.Table:
        unit = _unit(_matrix(table["vector"]))
        _, first, node = np.unique(np.rint(unit / SAME), axis=0, return_index=True, return_inverse=True)
        edges, entry = vector_graph.build(unit[first])
        # Vectors of one node lie together.
        order = np.argsort(node.ravel(), kind="stable")
        table = table.take(order)
        return pa.table(
            {
                "shard": table["shard"][:1],
                "size": table["size"][:1],
                "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                "vectors": pa.array([_matrix(table["vector"]).tobytes()], pa.binary()),
                "sizes": pa.array([np.bincount(node.ravel()).astype("<i4").tobytes()], pa.binary()),
                "edges": pa.array([edges.astype("<i4").tobytes()], pa.binary()),
                "entry": pa.array([entry], pa.int32()),
            }
        )

    graphs = placed.repartition(4 * shards, "shard", "size").groupBy("shard", "size").applyInArrow(
        build, "shard int, size int, ids array<array<long>>, vectors binary, sizes binary, edges binary, entry int"
    )
    return written(graphs, "vector-graphs")


def search(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query but the query's own.

    Ties go to the smaller id. Rows or queries without an id or whose vector has no
    direction take no part. Vectors are compared with those of their own length
    only. A repeated row counts once.
    """
    asked = queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("query"))
    asked = asked.filter(F.col("query_id").isNotNull() & _usable("query")).distinct()
    blocks = asked.count() // BLOCK_QUERIES + 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    shards = index.select(F.col("shard").alias("shard"), F.col("size").alias("size"))
    left = asked.withColumn("size", F.size("query")).join(shards, "size").select("shard", "size", block, "query_id", "query")
    right = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    wanted = neighbours * RESCORED
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def look(table: pa.Table, graph: pa.Table) -> pa.Table:
        if not table.num_rows or not graph.num_rows:
            return schema.empty_table()
        g = graph.to_pylist()[0]
        x = np.frombuffer(g["vectors"]).reshape(-1, g["size"])
        sizes = np.frombuffer(g["sizes"], "<i4").astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        edges = np.frombuffer(g["edges"], "<i4").reshape(len(sizes), -1)
        q, ids = _matrix(table["query"]), table["query_id"].to_numpy()
        unit, unit_q = _unit(x[starts]), _unit(q)
        out = []
        for i in range(0, len(q), vector_graph.TOGETHER):
            near = vector_graph.beam_search(unit, edges, g["entry"], unit_q[i : i + vector_graph.TOGETHER], QUERY_BEAM)[0][:, :wanted]
            for row, nodes in enumerate(near, i):
                at = np.concatenate([np.arange(starts[n], starts[n] + sizes[n]) for n in nodes if n >= 0])
                score = cosines(q[row : row + 1], x[at])
                # Any row that can be among the nearest is one of the best vectors, or ties with the last of them.
                last = np.partition(score, -neighbours - 1)[-neighbours - 1] if len(score) > neighbours else -2.0
                kept = np.flatnonzero(score >= last)
                found = sorted((-score[k], m) for k in kept for m in g["ids"][at[k]] if m != ids[row])[:neighbours]
                out.append((np.full(len(found), ids[row]), np.array([m for _, m in found], np.int64), np.array([-s for s, _ in found], float)))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table(columns, schema=schema)

    key_columns = ["shard", "size", "block"]
    found = left.groupBy(*key_columns).cogroup(right.groupBy(*key_columns)).applyInArrow(look, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
