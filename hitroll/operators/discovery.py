"""How many different things smaller draws from a table would find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERCENTS = range(5, 101, 5)
#: Things with more rows than this are in every draw of ``PERCENTS``: the chance to miss one is below 1e-21.
CERTAIN = 1000


def discovery_curve(things: DataFrame, total: int, kinds: list[str]) -> DataFrame:
    """(percent, hits, one column for each of ``kinds``) for rows of (kind, rows), one for each thing.

    ``hits`` rows are drawn from ``total`` without replacement, and a kind's column is the mean
    number of its things with a row among them, over all possible draws. Things with the same
    number of rows have the same chance, so the work doesn't depend on the number of things.
    """
    sizes = things.groupBy("kind", F.least("rows", F.lit(CERTAIN)).alias("rows")).agg(F.count("*").alias("things"))
    drawn = F.expr(f"{total}L * percent div 100")
    asked = sizes.withColumn("percent", F.explode(F.array(*map(F.lit, PERCENTS)))).withColumn("hits", drawn)
    # The first row is missed with chance (total - hits) / total, the next is one of the rest, and so on.
    missed = F.aggregate(
        F.sequence(F.lit(0), F.col("rows") - 1), F.lit(1.0), lambda chance, i: chance * (F.lit(total) - F.col("hits") - i) / (F.lit(total) - i)
    )
    found = asked.withColumn("found", F.struct("rows", (F.col("things") * (1 - missed)).alias("mean")))

    def mean(kind: str) -> Column:
        # Always added in the same order, so that rounding can't make a larger draw find less.
        parts = F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("found"))))
        return F.aggregate(parts, F.lit(0.0), lambda all_, part: all_ + part["mean"]).alias(kind)

    return found.groupBy("percent", "hits").agg(*map(mean, kinds))
