"""Greedy set cover: few sets that together hold every item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.operators.topk import global_rank
from hitroll.session import cut_lineage


def greedy_cover(pairs: DataFrame, group: str, item: str) -> DataFrame:
    """(step, group, new_items, n_items) of the sets that a greedy choice takes, in its order.

    The set with the most items that no chosen set holds yet is taken next; ties go to the
    smallest name. A set that comes before all sets with which it shares an open item will be
    taken with just its present items, whatever happens elsewhere. So all such sets are taken
    together, and a round replaces many steps.
    """
    every = cut_lineage(pairs.select(F.col(group).alias("group"), F.col(item).alias("item")).distinct())
    open_, chosen = every, None
    while not open_.isEmpty():
        sizes = open_.groupBy("group").agg(F.count("*").alias("size"))
        ranked = open_.join(sizes, "group").withColumn("place", F.struct((-F.col("size")).alias("less"), "group"))
        first = ranked.groupBy("item").agg(F.min("place").alias("first"))
        won = first.groupBy(F.col("first.group").alias("group"), (-F.col("first.less")).alias("size")).agg(F.count("*").alias("won"))
        taken = cut_lineage(won.filter("won = size").select("group", F.col("size").alias("new_items")))
        chosen = taken if chosen is None else chosen.unionByName(taken)
        held = open_.join(taken, "group", "left_semi").select("item").distinct()
        open_ = cut_lineage(open_.join(held, "item", "left_anti"))
    if chosen is None:
        chosen = every.select("group", F.lit(0).cast("long").alias("new_items"))
    totals = every.groupBy("group").agg(F.count("*").alias("n_items"))
    ordered = global_rank(chosen.join(totals, "group"), [F.desc("new_items"), F.asc("group")], "step")
    return ordered.select(F.col("step").cast("int").alias("step"), F.col("group").alias(group), "new_items", "n_items")
