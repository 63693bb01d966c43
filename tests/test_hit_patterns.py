"""Chains of alignments, redrawn ranges and share alarms against plain versions."""

from __future__ import annotations

import datetime
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from hitroll.operators.chains import best_chains
from hitroll.operators.resample import redrawn_ranges
from hitroll.streaming import jobs
from hitroll.streaming.alarms import share_alarms
from tests.conftest import rows_of


def test_chains_equal_trying_all(spark):
    rng = random.Random(1)
    rows = []
    for pair in range(150):
        for _ in range(rng.randrange(1, 8)):
            q, s = sorted(rng.choices(range(1, 40), k=2)), sorted(rng.choices(range(1, 40), k=2), reverse=rng.random() < 0.5)
            rows.append((f"g{pair % 9}", f"r{pair}", *q, *s, rng.choice([5, 5, 7, 30, 0, -4])))
    rows.append(rows[0])
    pairs = defaultdict(list)
    for row in rows:
        pairs[row[:2]].append(row[2:])

    def follows(a, b):
        minus = a[2] > a[3]
        return minus == (b[2] > b[3]) and b[0] > a[1] and (b[2] < a[3] if minus else b[2] > a[3])

    want = []
    for pair, lines in pairs.items():
        chains = [c for n in range(1, len(lines) + 1) for c in combinations(sorted(lines), n) if all(map(follows, c, c[1:]))]
        score, less = max((sum(x[4] for x in c), -len(c)) for c in chains)
        want.append((*pair, score, -less, len(lines)))
    got = best_chains(spark.createDataFrame(rows, "cds string, subject string, q_start long, q_end long, s_start long, s_end long, score int"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def _totals(weights, most):
    """Chances of the totals 0 to ``most`` when each read is drawn a Poisson number of times."""
    chances = [1.0] + [0.0] * most
    for w, n in weights:
        part = [exp(-n + k * log(n) - lgamma(k + 1)) for k in range(most // w + 1)]
        chances = [sum(part[k] * chances[t - k * w] for k in range(t // w + 1)) for t in range(most + 1)]
    return chances


def test_ranges_hold_95_of_100_draws(spark):
    kos = {"one": [(1, 1)], "few": [(1, 3), (2, 2), (5, 1)], "many": [(1, 60), (3, 9)], "heavy": [(40, 2), (1, 30)]}
    df = spark.createDataFrame([(k, w, n) for k, ws in kos.items() for w, n in ws], "name string, weight long, reads long")
    got = {r.name: r for r in redrawn_ranges(df).collect()}
    for ko, weights in kos.items():
        chance, r = _totals(weights, 400), got[ko]
        assert r.total == sum(w * n for w, n in weights)
        assert sum(chance[: r.low]) <= 0.06 and sum(chance[: r.low + 1]) >= 0.005
        assert 1 - sum(chance[: r.high + 1]) <= 0.06 and 1 - sum(chance[: r.high]) >= 0.005
    assert rows_of(redrawn_ranges(df.repartition(5))) == rows_of(redrawn_ranges(df))


def _alarms(rows):
    hits, out = defaultdict(Counter), []
    for day, cds, n in rows:
        hits[day][cds] += n
    for cds in {c for _, c, _ in rows}:
        level = own = every = 0
        for day in sorted(hits):
            h, total = hits[day][cds], sum(hits[day].values())
            if every:
                level = max(0, level + h * log(2) - total * own / every)
                if level >= 5:
                    out.append((day, cds, h, total * own / every, level))
                    level = 0
            own, every = own + h, every + total
    return out


def test_alarms_equal_a_plain_loop(spark):
    rng = random.Random(2)
    day = lambda n: datetime.date(2026, 1, 1) + datetime.timedelta(n)
    rows = [(day(d), f"g{g}", rng.randrange(1, 30)) for d in range(0, 60, 2) for g in range(12) if rng.random() < 0.7]
    rows += [(day(d), "rising", 3 if d < 30 else 12) for d in range(0, 60, 2)]
    got = share_alarms(spark.createDataFrame(rows, "day date, cds string, hits long"))
    want = _alarms(rows)
    assert any(r[1] == "rising" for r in want)
    assert [tuple(r) for r in got.orderBy("day", "cds").collect()] == [(*r[:3], pytest.approx(r[3]), pytest.approx(r[4])) for r in sorted(want)]
    assert share_alarms(spark.createDataFrame([], "day date, cds string, hits long")).collect() == []


def test_stream_alarms_survive_restart_and_late_lines(spark, sf_small, tmp_path):
    root = tempfile.mkdtemp(prefix="hitroll-alarms-")
    lines = spark.read.parquet(f"{sf_small}/hit_lines.parquet")
    late = F.xxhash64("file") % 3 == 0
    table = f"{tmp_path}/hit_lines.parquet"
    lines.filter(~late).coalesce(1).write.parquet(table)
    jobs.stream_gene_share_alarms(spark, str(tmp_path), root=root)
    lines.filter(late).coalesce(1).write.mode("append").parquet(table)
    got = rows_of(jobs.stream_gene_share_alarms(spark, str(tmp_path), root=root))
    assert got == rows_of(jobs.stream_gene_share_alarms(spark, str(tmp_path), root=root))
    assert got == rows_of(jobs.stream_gene_share_alarms(spark, sf_small, root=tempfile.mkdtemp(prefix="hitroll-alarms-")))
