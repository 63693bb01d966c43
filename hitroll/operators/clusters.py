"""Representatives of nearly equal sequences, each with those that it stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.operators.align import _cpu_partitions
from hitroll.operators.topk import global_rank
from hitroll.session import cut_lineage

WORD = 28
#: Part of a sequence's words that its representative holds at least.
SHARED = 0.5


def representatives(sequences: DataFrame, letters: int = WORD, least: float = SHARED) -> DataFrame:
    """(id, representative, shared) for rows of (id, seq, length).

    Sequences are considered from the longest to the shortest, ties by id. Each joins the
    earliest representative that holds ``least`` of its distinct words of A, C, G and T, or
    becomes one itself. ``shared`` is that part; it is null for a sequence without words.

    Sequences are compared with representatives only, never all with all. In each round all
    those become representatives that no earlier open sequence can stand for: too few of
    their words stand in any earlier one. What they stand for is then settled.
    """
    # Equal sequences have the same fate, so only the first of each takes part.
    distinct = sequences.groupBy("seq").agg(F.min("id").alias("first"), F.first("length").alias("length"))
    order = global_rank(distinct, [F.desc("length"), F.asc("first")], "nth")
    starts = F.when(F.col("length") >= letters, F.sequence(F.lit(1), F.col("length") - letters + 1))
    spread = order.select("nth", "seq", "length").repartition(_cpu_partitions(order), "nth")
    cut = spread.select("nth", "seq", F.explode(starts).alias("at")).select("nth", F.substring("seq", F.col("at"), F.lit(letters)).alias("word"))
    words = cut_lineage(cut.filter(F.length(F.translate("word", "ACGT", "")) == 0).select("nth", F.xxhash64("word").alias("word")).distinct())
    sizes = cut_lineage(words.groupBy("nth").agg(F.count("*").alias("size")))
    # Spark's size estimates leave out that a sequence has many words. Without the hints it would
    # take tables of words for small and collect them in its driver.
    open_, joined = words, None
    while not open_.isEmpty():
        first = open_.groupBy("word").agg(F.min("nth").alias("first"))
        earlier = open_.join(first.hint("merge"), "word").groupBy("nth").agg(F.count_if(F.col("first") < F.col("nth")).alias("earlier"))
        new = earlier.join(sizes.hint("merge"), "nth").filter(F.col("earlier") < least * F.col("size")).select("nth")
        held = words.join(new.hint("merge"), "nth", "left_semi").select(F.col("nth").alias("by"), "word")
        shared = words.join(held.hint("merge"), "word").filter("by <= nth").groupBy("nth", "by").agg(F.count("*").alias("n"))
        found = cut_lineage(shared.join(sizes.hint("merge"), "nth").select("nth", "by", (F.col("n") / F.col("size")).alias("shared")).filter(F.col("shared") >= least))
        joined = found if joined is None else joined.unionByName(found)
        open_ = cut_lineage(open_.join(found.select("nth").distinct().hint("merge"), "nth", "left_anti"))
    if joined is None:
        joined = sizes.select("nth", F.col("nth").alias("by"), F.lit(1.0).alias("shared"))
    best = joined.groupBy("nth").agg(F.min(F.struct("by", "shared")).alias("best")).select("nth", "best.*")
    names = order.select(F.col("nth").alias("by"), F.col("first").alias("representative"))
    # Equal sequences without words have nothing in common that counts.
    return (
        sequences.select("id", "seq").join(order.select("seq", "nth"), "seq").join(best, "nth", "left").join(names, "by", "left")
        .select("id", F.coalesce("representative", "id").alias("representative"), "shared")
    )
