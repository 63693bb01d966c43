"""Mixes the sources of a corpus to target weights without sorting its documents.

Every document gets a place from a hash. A source's documents below a place are a random
part of it, and a larger budget only adds documents to those of a smaller one. So a source
needs no more than the place at which its budget is used up. It is found with histograms:
words are summed by source and place bucket, and only the one bucket in which the budget
ends is divided again, until it holds a single place. A budget above the source's size
takes every document once and then again those below the place. The document at the place
itself is taken as far as the budget lasts.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitroll.llm.shared import written

#: Weights of the sources in the order of their names, repeated from the start.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a part of the corpus, and how often a source may be taken at most.
SHARE, MOST_COPIES = 1.5, 2
#: A place has LEVELS x LEVEL_BITS bits. Each histogram divides a bucket by that many more.
LEVELS, LEVEL_BITS = 5, 12

WORD = r"[^\x20\x09-\x0D]+"


def with_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size): each source's words in the mix.

    ``share`` of all words is dealt out by weight. A source stops at ``most_copies`` times
    its size; what is over goes to the others by weight until no source is above.
    """
    # Numbered by the task that holds a source in the order of names, so no task sees them all.
    tagged = written(sources.orderBy(F.col("source").isNull(), "source").withColumn("tag", F.monotonically_increasing_id()), "mix-sources")
    task = F.shiftright("tag", 33)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    nth = F.col("offset") + F.col("tag") - F.shiftleft("task", 33)
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    weighed = written(tagged.withColumn("task", task).join(offsets, "task").select("source", "source_size", weight.alias("weight")), "mix-weights")

    cap = F.col("source_size") * most_copies
    wanted = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        over = F.col("weight") * F.lit(level) > cap
        now, taken, open_ = weighed.agg(F.count_if(over), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))).first()
        if now == full:
            break
        full = now
        level = (wanted - (taken or 0)) / open_ if open_ else inf
    return weighed.withColumn("target", F.least(F.col("weight") * F.lit(level), cap.cast("double")))


def _bucket_cuts(sized: DataFrame, open_: DataFrame, level: int) -> DataFrame:
    """Where each source's budget ends in its open bucket: (source, low, rest, single, within).

    ``low`` is the first place of the part that holds the end and ``rest`` the words still
    wanted of it, which has ``within`` words, all at one place if it is ``single``.
    """
    width = 1 << LEVEL_BITS * (LEVELS - level)
    part = width >> LEVEL_BITS
    wanted = open_.select(F.col("source").alias("of"), "low", "rest")
    inside = F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + width)
    parts = (
        sized.join(wanted, inside)
        .groupBy("source", "rest", (F.col("place") - F.col("place") % part).alias("start"))
        .agg(F.sum("size").alias("within"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    before = F.sum("within").over(Window.partitionBy("source").orderBy("start")) - F.col("within")
    return (
        parts.withColumn("before", before)
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("within") >= F.col("rest")))
        .select(
            "source", F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(F.col("start")).alias("low"),
            (F.col("rest") - F.col("before")).alias("rest"), (F.col("first") == F.col("last")).alias("single"), "within",
        )
    )


def _ends(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(of, source_size, target, copies, end, part) of every source.

    Every document is taken ``copies`` times, once more below the place ``end``, and in
    ``part`` at that place.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    planned = targets.withColumn("copies", copies).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    open_ = planned.filter("rest > 0").select("source", F.lit(0).cast("long").alias("low"), "rest")
    found = []
    for level in range(LEVELS):
        cuts = written(_bucket_cuts(sized, open_, level), "mix-cuts")
        found.append(cuts.filter("single").select(F.col("source").alias("cut"), F.col("low").alias("end"), (F.col("rest") / F.col("within")).alias("part")))
        open_ = cuts.filter("not single")
        if open_.isEmpty():
            break
    ends = found[0]
    for more in found[1:]:
        ends = ends.unionByName(more)
    return planned.join(ends, F.col("source").eqNullSafe(F.col("cut")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "copies", F.coalesce("end", F.lit(0)).alias("end"), F.coalesce("part", F.lit(0.0)).alias("part")
    )


def _place(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - LEVELS * LEVEL_BITS)


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
) -> DataFrame:
    """(key, size, source_size, target, taken) of every row of ``docs``.

    ``size`` counts a text's words, ``source_size`` those of its source, ``target`` the words
    that the mix wants of the source and ``taken`` those it takes of the text. That is the whole
    text, once or several times or not at all; only the text at which its source's budget
    ends is taken in part, from its start. The same rows give the same mix.

    A null text has no words. Rows without a source are a source of their own, the last by
    name. Rows with the same key and text are treated alike. Without any words nothing is
    taken.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), _place(F.col(key), F.col(text)).alias("place")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ends = written(_ends(sized, with_targets(sources, weights, share, most_copies)), "mix-ends")
    again = F.when(F.col("place") < F.col("end"), F.col("size")).when(F.col("place") == F.col("end"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    return sized.join(ends, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * F.col("copies") + again).cast("long").alias("taken")
    )
