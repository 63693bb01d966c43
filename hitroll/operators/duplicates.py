"""Reads that a sequencer produced several times from one molecule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.operators.align import _cpu_partitions

#: Reads of at least this many letters are compared only if they share so many first letters.
HEAD = 32
#: Reads that are listed by one task, on average.
LISTED = 25_000


def longest_copies(reads: DataFrame) -> DataFrame:
    """``reads`` (id, seq, length, ...) with ``kept_id``: the longest read that begins with the whole read.

    Copies start at the same base and differ in length only. Of equally long ones the smallest
    id is kept. A read without letters is kept itself.

    Reads are not compared in pairs. Each is listed under a digest of its first letters, for
    each length that a copy of it can have, and every digest keeps its longest read. Those are the
    lengths of the reads with the same head, so a read that shares its head with none, as most
    do, is listed once. Equal reads are combined before their list is moved. A list is many times
    as large as its reads, so the number of tasks that make it grows with the reads.
    """
    cut = lambda n: F.unhex(F.md5(F.substring("seq", F.lit(1), n)))
    some = reads.filter("length > 0")
    head = F.when(F.col("length") >= HEAD, F.substring("seq", 1, HEAD)).alias("head")
    lengths = some.groupBy(head).agg(F.collect_set("length").alias("lengths"))
    alike = lengths.filter("head is not null and size(lengths) > 1")
    # Any read can begin with one that is shorter than a head. These have 31 lengths at most.
    short = some.filter(F.col("length") < HEAD).agg(F.collect_set("length")).scalar()
    own = F.array_union(F.array("length"), F.concat(F.coalesce("lengths", F.array().cast("array<int>")), short))
    asked = some.select("id", "seq", "length", head).join(alike, "head", "left").select("id", "seq", "length", own.alias("lengths"))
    asked = asked.repartition(_cpu_partitions(some) + some.count() // LISTED, "seq")
    listed = asked.select("id", "seq", "length", F.explode(F.filter("lengths", lambda n: n <= F.col("length"))).alias("letters"))
    longest = F.min(F.struct((-F.col("length")).alias("less"), "id"))
    best = listed.groupBy("letters", cut(F.col("letters")).alias("digest")).agg(longest["id"].alias("kept_id"))
    found = reads.withColumn("digest", cut(F.col("length"))).join(best.withColumnRenamed("letters", "length"), ["length", "digest"], "left")
    return found.select(*reads.columns, F.coalesce("kept_id", "id").alias("kept_id"))
