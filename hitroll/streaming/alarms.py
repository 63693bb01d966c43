"""Alarms for genes whose share of the hits rises lastingly, by a cumulative sum over days."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The sum at which an alarm is raised and starts anew.
LIMIT = 5.0


def share_alarms(daily: DataFrame, limit: float = LIMIT) -> DataFrame:
    """(day, cds, hits, expected, level) for the hits per gene and day (day, cds, hits).

    Each day from the second on, a gene's sum grows by its hits x ln 2 and falls by the hits
    expected from its share on all earlier days, but not below 0. So it rises only if a
    doubled share explains the hits better than an unchanged one. A gene's days are folded
    in order; there are as many as days with hits of any gene.
    """
    totals = daily.groupBy("day").agg(F.sum("hits").alias("total"))
    days = totals.agg(F.array_sort(F.collect_list(F.struct("day", "total"))).alias("days"))
    genes = daily.groupBy("cds").agg(F.map_from_entries(F.collect_list(F.struct("day", "hits"))).alias("hits"))
    alarm = "struct<day: date, hits: bigint, expected: double, level: double>"
    start = F.struct(
        F.lit(0.0).alias("level"), F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("every"), F.array().cast(f"array<{alarm}>").alias("alarms")
    )

    def next_day(s, day):
        hits = F.coalesce(F.try_element_at("hits", day["day"]), F.lit(0).cast("long"))
        expected = F.coalesce(F.try_divide(day["total"].cast("double") * s["own"], s["every"]), F.lit(0.0))
        level = F.when(s["every"] > 0, F.greatest(F.lit(0.0), s["level"] + hits * F.lit(log(2)) - expected)).otherwise(0.0)
        raised = F.array(F.struct(day["day"].alias("day"), hits.alias("hits"), expected.alias("expected"), level.alias("level")))
        return F.struct(
            F.when(level >= limit, 0.0).otherwise(level).alias("level"), (s["own"] + hits).alias("own"), (s["every"] + day["total"]).alias("every"),
            F.when(level >= limit, F.concat(s["alarms"], raised)).otherwise(s["alarms"]).alias("alarms"),
        )

    found = genes.withColumn("days", days.scalar()).select("cds", F.inline(F.aggregate("days", start, next_day, lambda s: s["alarms"])))
    return found.select("day", "cds", "hits", "expected", "level")
