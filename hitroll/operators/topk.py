"""Ordering operators: top-k and exact global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.session import cut_lineage


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``.

    sort + limit plans as TakeOrderedAndProject: every task keeps its own k best
    rows and only those reach the final merge, so no global sort happens.
    """
    return df.orderBy(*order).limit(k)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a dense 1-based position in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, tagged with partition id and a
    monotonically increasing id, and checkpointed so the tags are stable. A table
    of per-partition counts (one row per partition, so its size is bounded by the
    partition count) gives each partition its offset. ``order`` must be a total
    order for the ranks to be deterministic.
    """
    tagged = cut_lineage(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    parts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first")
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "rank", salt_buckets: int = 32
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n.

    Two stages keep one hot group from landing in a single task: rows are first
    ranked within (group, salt) where the salt spreads a group over
    ``salt_buckets`` tasks, keeping at most n rows per salt; the final ranking then
    sees at most n x salt_buckets rows per group. ``order`` must be total.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(name, F.row_number().over(w2)).filter(F.col(name) <= n)
