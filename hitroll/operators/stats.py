"""Distributed statistics over numeric columns: correlation matrix and a linear fit.

Each is one aggregation pass (partial sums per task, merged once), never a pull of
the rows to one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` as (col_a, col_b, corr).

    Each pair uses only rows where both values are non-null. corr is NULL when fewer
    than two such rows exist or a column is constant over them; the diagonal is 1
    where defined. An empty input gives no rows.
    """
    aggs = [F.count("*").alias("_rows")]
    cols = list(cols)
    # Each unordered pair is computed once and mirrored, so the matrix is exactly symmetric.
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.covar_samp(x, y).alias(f"_c{i}"),
            F.stddev_samp(x).alias(f"_sx{i}"),
            F.stddev_samp(y).alias(f"_sy{i}"),
        ]
    one = df.agg(*aggs)
    values = {}
    for i, (a, b) in enumerate(pairs):
        n, c, sx, sy = (F.col(f"_{p}{i}") for p in ("n", "c", "sx", "sy"))
        defined = (n >= 2) & (sx > 0) & (sy > 0)
        value = F.lit(1.0) if a == b else F.least(F.greatest(c / (sx * sy), F.lit(-1.0)), F.lit(1.0))
        values[(a, b)] = values[(b, a)] = F.when(defined, value)
    entries = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), values[(a, b)].alias("corr"))
        for a in cols
        for b in cols
    ]
    return one.filter(F.col("_rows") > 0).select(F.inline(F.array(*entries)))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` with an intercept: (n, slope, intercept, r2).

    n counts rows with both values. slope and intercept are NULL when n < 2 or x is
    constant; r2 (squared Pearson correlation) is NULL when either column is constant.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    s = df.agg(
        F.count(xv).alias("n"),
        F.covar_samp(xv, yv).alias("cxy"),
        F.var_samp(xv).alias("vx"),
        F.var_samp(yv).alias("vy"),
        F.avg(xv).alias("mx"),
        F.avg(yv).alias("my"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    r2 = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.least(F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")), F.lit(1.0)),
    )
    return s.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def _upto(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``, none if that is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))


def _log_choose(n: Column, k: Column) -> Column:
    """log of the number of ways to choose ``k`` of ``n``."""
    return F.aggregate(_upto(F.lit(1).cast("long"), k), F.lit(0.0), lambda s, i: s + F.log((n - k + i) / i))


def hypergeometric_tail(population: Column, marked: Column, drawn: Column, found: Column) -> Column:
    """Chance of ``found`` or more marked items when ``drawn`` are drawn from ``population`` without replacement.

    The outcomes on one side of ``found`` are summed from the likeliest on, relative to it, and
    that one is computed as a logarithm. So the smallest chances are as precise as large ones.
    """
    n, m, d, k = (c.cast("long") for c in (population, marked, drawn, found))
    above = k * (n + 2) > (d + 1) * (m + 1)  # beyond the likeliest outcome the upper side falls
    first = F.when(above, k).otherwise(k - 1)
    likelihood = _log_choose(m, first) + _log_choose(n - m, d - first) - _log_choose(n, d)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def summed(steps: Column, ratio) -> Column:
        def add(s: Column, i: Column) -> Column:
            term = s["term"] * ratio(i)
            return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

        return F.exp(likelihood + F.log(F.aggregate(steps, start, add, lambda s: s["sum"])))

    up = summed(_upto(k, F.least(m, d) - 1), lambda i: (m - i).cast("double") * (d - i) / ((i + 1).cast("double") * (n - m - d + i + 1)))
    least = F.greatest(F.lit(0).cast("long"), d - (n - m))
    down = summed(F.reverse(_upto(least + 1, k - 1)), lambda i: i.cast("double") * (n - m - d + i) / ((m - i + 1).cast("double") * (d - i + 1)))
    return F.when(k <= least, 1.0).when(k > F.least(m, d), 0.0).when(above, F.least(up, F.lit(1.0))).otherwise(1 - down)


def with_corrected_p(tests: DataFrame, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """Add ``p`` corrected for the number of tests (Benjamini and Hochberg 1995).

    All tests are ordered in one task, so there should be no more than a catalog has entries.
    """
    ranked = tests.withColumn("_rank", F.row_number().over(Window.orderBy(p))).withColumn("_n", F.count("*").over(Window.partitionBy()))
    onwards = Window.orderBy(p).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return ranked.withColumn(name, F.min(F.col(p) * F.col("_n") / F.col("_rank")).over(onwards)).drop("_rank", "_n")
