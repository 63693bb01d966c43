"""Approximate aggregates in bounded memory (HyperLogLog and quantile sketches).

All are Spark's built-in sketch aggregates: each task keeps a fixed-size sketch per
group and sketches merge associatively, so memory does not grow with the rows.
Distinct counts use the DataSketches HLL aggregate, whose buffer is one compact
binary value (exact for small sets, 2^lgConfigK registers at most); Spark's older
HyperLogLog++ spreads its registers over thousands of buffer fields, which makes
fine accuracies costly to compile and merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.session import cut_lineage

# Register counts (log2) of the distinct-count sketches. 2^14 registers give about
# 0.8% relative standard error, so a 5% bound per group sits at six standard
# errors; the single global sketch uses 2^16 registers (about 0.4%, 64 KB) for
# its 2% bound.
GROUP_LG_K = 14
GLOBAL_LG_K = 16
# Quantile sketch accuracy: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000


def _distinct_estimate(value: str, lg_k: int) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)), F.lit(0)).cast("double")


def distinct_per_group(df: DataFrame, group: str, value: str, out: str, lg_k: int = GROUP_LG_K) -> DataFrame:
    """(group, hit_lines, out): exact rows and estimated distinct values per group."""
    return df.groupBy(group).agg(F.count("*").alias("hit_lines"), _distinct_estimate(value, lg_k).alias(out))


def distinct_overall(df: DataFrame, value: str, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """One row: exact rows and estimated distinct values (0 and 0 on empty input)."""
    return df.agg(F.count("*").alias("hit_lines"), _distinct_estimate(value, lg_k).alias("reads_est"))


def quantiles_per_group(
    df: DataFrame, group: str, value: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    q = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY)
    names = [f"p{int(round(p * 100))}" for p in probs]
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(group, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with counts and shares.

    Per-key counts come from one partial/final aggregation (a bounded hash map per
    task, spilling if needed) and are exact, which meets any error bound. The
    total is their sum, so the rows are read once.
    """
    counts = cut_lineage(df.groupBy(key).agg(F.count("*").cast("double").alias("hits_est")))
    total = counts.agg(F.coalesce(F.sum("hits_est"), F.lit(0.0))).first()[0]
    return counts.filter(F.col("hits_est") >= F.lit(min_share * total)).select(
        key, "hits_est", (F.col("hits_est") / F.lit(total if total else 1.0)).alias("share_est")
    )
