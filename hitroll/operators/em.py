"""Expectation-maximisation sharing of multi-mapping reads among genes.

A read hit by several genes is split among them in proportion to the genes'
current hits, and the genes' hits are then summed up again, until they are stable.
Only genes that share reads influence each other, so each group of genes connected
by reads is solved on its own and its result doesn't depend on other data. Within a
group all reads of the same set of genes are one row. Groups up to ``LARGE`` are solved
in a task each; larger ones, in which most genes of a catalog can be, by joins over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.operators.graph import connected_components
from hitroll.session import cut_lineage

MAX_ROUNDS = 1_000_000
#: Largest change of a gene's hits in a round, as a part of its group's hits, that counts as stable.
TOLERANCE = 1e-9
#: Genes of all gene sets of a group, each as often as it occurs, that one task solves.
LARGE = 2_000_000


def solve(sets: list[list[str]], mass: np.ndarray, max_rounds: int = MAX_ROUNDS, tol: float = TOLERANCE) -> tuple[list[str], np.ndarray, int]:
    """Genes, their hits and the rounds taken, for gene sets with ``mass`` hits to share in each."""
    genes = sorted({g for s in sets for g in s})
    gene = np.searchsorted(genes, [g for s in sets for g in s])
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hits = np.bincount(gene, mass[of], len(genes))
    for rounds in range(1, max_rounds + 1):
        share = hits[gene]
        new = np.bincount(gene, mass[of] * share / np.bincount(of, share, len(sets))[of], len(genes))
        change = np.abs(new - hits).max()
        hits = new
        if change <= tol * mass.sum():
            return genes, hits, rounds
    raise RuntimeError(f"hits of {len(genes)} genes still change after {max_rounds} rounds")


def solve_spread(sets: DataFrame, max_rounds: int = MAX_ROUNDS, tol: float = TOLERANCE) -> DataFrame:
    """(cds, em_hits, rounds) as by ``solve`` for each group of (component, genes, mass), without a task that holds a group.

    The gene sets stay where they are. In each round the hits of the genes, one row each, go to
    them and are summed up again. Groups that are stable take no part in later rounds.
    """
    sets = cut_lineage(sets).withColumn("set", F.monotonically_increasing_id())
    members = sets.select("component", "set", "mass", F.explode("genes").alias("cds")).repartition("set").persist()
    total = cut_lineage(sets.groupBy("component").agg(F.sum("mass").alias("total")))
    hits = cut_lineage(members.groupBy("component", "cds").agg(F.sum("mass").cast("double").alias("hits")))
    part = F.col("mass") * F.col("hits") / F.sum("hits").over(Window.partitionBy("set"))
    solved = None
    for rounds in range(1, max_rounds + 1):
        shared = members.join(hits, ["component", "cds"]).withColumn("part", part)
        new = cut_lineage(shared.groupBy("component", "cds").agg(F.sum("part").alias("new"), F.max("hits").alias("old")))
        change = new.groupBy("component").agg(F.max(F.abs(F.col("new") - F.col("old"))).alias("change")).join(total, "component")
        stable = [r.component for r in change.filter(F.col("change") <= tol * F.col("total")).collect()]  # few groups are large
        hits = new.select("component", "cds", F.col("new").alias("hits"))
        if stable:
            found = hits.filter(F.col("component").isin(stable)).select("cds", F.col("hits").alias("em_hits"), F.lit(rounds).alias("rounds"))
            solved = found if solved is None else solved.unionByName(found)
            hits = hits.filter(~F.col("component").isin(stable))
            if hits.isEmpty():
                members.unpersist()
                return solved
    raise RuntimeError(f"hits of large groups of genes still change after {max_rounds} rounds")


def em_shares(hits: DataFrame) -> DataFrame:
    """(cds, hit_lines, unique_lines, em_hits, rounds) from rows of (cds, subject).

    Each read's mass is its number of hit lines; em_hits sums to the total line count.
    A gene that shares no read keeps its hits and takes no round.
    """
    pairs = hits.groupBy("subject", "cds").agg(F.count("*").alias("n"))
    reads = pairs.groupBy("subject").agg(F.sort_array(F.collect_list(F.struct("cds", "n"))).alias("g"))
    sets = reads.groupBy(F.col("g.cds").alias("genes")).agg(
        F.sum(F.aggregate("g.n", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("mass"),
    )
    lines = hits.groupBy("cds").agg(F.count("*").alias("hit_lines"))
    sets = cut_lineage(sets)
    own = sets.filter(F.size("genes") == 1).select(F.col("genes")[0].alias("cds"), F.col("mass").alias("unique_lines"))
    shared = sets.filter(F.size("genes") > 1)
    first = F.col("genes")[0]
    edges = shared.select(F.explode("genes").alias("src"), first.alias("dst")).filter("src != dst").distinct()
    groups = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("id")), edges)
    placed = cut_lineage(sets.join(groups, first == F.col("id")).select("component", "genes", "mass"))
    large = cut_lineage(placed.groupBy("component").agg(F.sum(F.size("genes")).alias("size")).filter(F.col("size") > LARGE).select("component"))

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        genes, em, rounds = solve([list(s) for s in pdf["genes"]], pdf["mass"].to_numpy(float))
        return pd.DataFrame({"cds": genes, "em_hits": em, "rounds": rounds})

    solved = placed.join(large, "component", "left_anti").groupBy("component").applyInPandas(share, "cds string, em_hits double, rounds int")
    if not large.isEmpty():
        solved = solved.unionByName(solve_spread(placed.join(large, "component", "left_semi")))
    return lines.join(own, "cds", "left").join(solved, "cds", "left").select(
        "cds", "hit_lines", F.coalesce("unique_lines", F.lit(0)).alias("unique_lines"),
        F.coalesce("em_hits", F.col("hit_lines").cast("double")).alias("em_hits"), F.coalesce("rounds", F.lit(0)).alias("rounds"),
    )
