"""The best series of alignments of a gene and a read that follow each other on both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_chains(alignments: DataFrame) -> DataFrame:
    """(cds, subject, score, lines, all_lines) for rows of (cds, subject, q_start, q_end, s_start, s_end, score).

    A chain's alignments are on one strand (minus if s_start > s_end), and each lies wholly
    after the one before on the gene, and in the strand's direction on the read. ``score`` is
    the greatest sum of any chain and ``lines`` its length, the least if several have it.
    """
    # On the minus strand positions count down, so their negatives count up.
    sign = F.when(F.col("s_start") > F.col("s_end"), -1).otherwise(1)
    lines = alignments.select(
        "cds", "subject", (sign == -1).alias("minus"), F.least("q_start", "q_end").alias("from"), F.greatest("q_start", "q_end").alias("to"),
        (sign * F.col("s_start")).alias("s_from"), (sign * F.col("s_end")).alias("s_to"), F.col("score").cast("long").alias("score"),
    )
    # Of lines at the same place a chain can have only one.
    places = lines.groupBy("cds", "subject", "minus", "from", "to", "s_from", "s_to").agg(F.max("score").alias("score"), F.count("*").alias("n"))
    strands = places.groupBy("cds", "subject", "minus").agg(
        F.array_sort(F.collect_list(F.struct("from", "to", "s_from", "s_to", "score"))).alias("places"), F.sum("n").alias("n")
    )
    chain = "struct<to: bigint, s_to: bigint, score: bigint, less: bigint>"

    def add(ends, p):
        before = F.filter(ends, lambda e: (e["to"] < p["from"]) & (e["s_to"] < p["s_from"]))
        best = F.array_max(F.transform(before, lambda e: F.struct(e["score"].alias("score"), e["less"].alias("less"))))
        # A sum below zero is no help to what follows.
        longer = best["score"] > 0
        score = p["score"] + F.when(longer, best["score"]).otherwise(0)
        less = F.when(longer, best["less"]).otherwise(0) - 1
        end = F.struct(p["to"].cast("long").alias("to"), p["s_to"].cast("long").alias("s_to"), score.cast("long").alias("score"), less.cast("long").alias("less"))
        return F.concat(ends, F.array(end))

    best = F.array_max(F.transform(F.aggregate("places", F.array().cast(f"array<{chain}>"), add), lambda e: F.struct(e["score"].alias("score"), e["less"].alias("less"))))
    return strands.groupBy("cds", "subject").agg(F.max(best).alias("best"), F.sum("n").alias("all_lines")).select(
        "cds", "subject", "best.score", (-F.col("best.less")).alias("lines"), "all_lines"
    )
