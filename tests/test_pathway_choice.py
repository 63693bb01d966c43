"""Pathways that explain the KOs, and chances of hit genes, against plain calculations."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from hitroll.operators.cover import greedy_cover
from hitroll.operators.stats import hypergeometric_tail, with_corrected_p


def _greedy(sets):
    held, out = set(), []
    while any(s - held for s in sets.values()):
        name = min(sets, key=lambda n: (-len(sets[n] - held), n))
        out.append((len(out) + 1, name, len(sets[name] - held), len(sets[name])))
        held |= sets[name]
    return out


@pytest.mark.parametrize("seed", range(4))
def test_cover_equals_plain_greedy(spark, seed):
    rng = random.Random(seed)
    sets = {f"p{i}{rng.choice('aBé')}": {f"k{int(rng.paretovariate(0.4)) % 90}" for _ in range(rng.randrange(1, 25))} for i in range(60)}
    pairs = [(name, item) for name, items in sets.items() for item in items] * 2
    got = greedy_cover(spark.createDataFrame(pairs, "path string, ko string"), "path", "ko")
    assert sorted(map(tuple, got.collect())) == _greedy(sets)


def test_nothing_to_cover(spark):
    assert greedy_cover(spark.createDataFrame([], "path string, ko string"), "path", "ko").collect() == []


def _tail(n, m, d, k):
    return float(sum(Fraction(comb(m, i) * comb(n - m, d - i), comb(n, d)) for i in range(k, min(m, d) + 1)))


def test_tail_equals_exact_sums(spark):
    cases = [(n, m, d, k) for n in (1, 2, 7, 12) for m in range(n + 1) for d in range(n + 1) for k in range(d + 1)]
    cases += [(5000, 300, 200, k) for k in (0, 1, 11, 12, 13, 40, 150, 200)] + [(9000, 800, 700, 299), (20000, 10000, 9000, 4400), (20000, 10000, 9000, 4700)]
    df = spark.createDataFrame(cases, "n long, m long, d long, k long")
    for r in df.withColumn("p", hypergeometric_tail(*map(F.col, "nmdk"))).collect():
        assert r.p == pytest.approx(_tail(r.n, r.m, r.d, r.k), rel=1e-9, abs=1e-300), r


def test_corrected_p(spark):
    p = [0.01, 0.04, 0.03, 0.03, 0.5, 1.0, 1e-200]
    rank = {v: sum(x <= v for x in p) for v in p}
    got = {r.p_value: r.q_value for r in with_corrected_p(spark.createDataFrame([(v,) for v in p], "p_value double")).collect()}
    assert got == pytest.approx({v: min(x * len(p) / rank[x] for x in p if x >= v) for v in p})
