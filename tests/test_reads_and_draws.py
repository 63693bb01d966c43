"""Duplicate reads, reads that join genes, and what smaller draws would find, against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction
from math import comb

import pytest

from hitroll.operators import duplicates
from hitroll.operators.discovery import discovery_curve
from hitroll.operators.duplicates import longest_copies
from hitroll.operators.fusions import joined_genes
from tests.conftest import rows_of


def test_longest_copies(spark):
    rng = random.Random(1)
    molecules = ["".join(rng.choices("ACGT", k=90)) for _ in range(12)]
    # Two molecules that part after a shared head, so copies of one begin like the other.
    molecules += [molecules[0][:50] + "A" * 30, molecules[0][:50] + "C" * 40]
    reads = {f"r{n}": rng.choice(molecules)[: rng.choice([3, 20, 31, 32, 33, 50, 51, 64, 80, 90])] for n in range(200)}
    reads |= {"n": molecules[1][:40] + "N", "one": "A", "none": "", "none too": ""}
    frame = spark.createDataFrame([(i, s, len(s)) for i, s in reads.items()], "id string, seq string, length int")
    want = {i: min((-len(t), j) for j, t in reads.items() if t.startswith(s))[1] if s else i for i, s in reads.items()}
    got = {r.id: r.kept_id for r in longest_copies(frame).collect()}
    assert got == want
    assert all(want[k] == k for k in want.values()) and len(set(want.values())) < 60


def test_tasks_that_list_reads_grow_with_them(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "LISTED", 10)
    rng = random.Random(3)
    tasks = []
    for size in (50, 250):
        reads = [(f"r{n}", "".join(rng.choices("ACGT", k=40)), 40) for n in range(size)]
        found = longest_copies(spark.createDataFrame(reads, "id string, seq string, length int"))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        tasks.append(int(re.search(r"RepartitionByExpression \[seq#\d+\], (\d+)", plan)[1]))
    assert tasks[1] - tasks[0] == 20


def test_joined_genes(spark):
    rng = random.Random(2)
    rows = []
    for read in range(120):
        for _ in range(rng.randrange(1, 9)):
            a = rng.randrange(1, 60)
            ends = [a, a + rng.randrange(0, rng.choice([5, 15, 50]))]
            rows.append((f"g{rng.randrange(5)}", f"r{read}", *(ends if rng.random() < 0.6 else ends[::-1])))
    rows += rows[:50]
    parts = defaultdict(set)
    for gene, read, s, e in rows:
        parts[read].add((gene, s > e, min(s, e), max(s, e)))
    joined, alone = defaultdict(set), defaultdict(set)
    for read, lines in parts.items():
        for a in lines:
            for b in lines:
                if a[0] != b[0] and a[1] == b[1] and a[3] < b[2]:
                    pair = (b[0], a[0]) if a[1] else (a[0], b[0])
                    joined[pair].add(read)
                    if not any(s <= a[3] and e >= a[2] and s <= b[3] and e >= b[2] for _, _, s, e in lines):
                        alone[pair].add(read)
    want = sorted((*pair, len(reads), len(alone[pair])) for pair, reads in joined.items())
    got = joined_genes(spark.createDataFrame(rows, "cds string, subject string, s_start long, s_end long"))
    assert any(0 < r[3] < r[2] for r in want) and rows_of(got) == want


@pytest.mark.parametrize("genes,kos", [([1], []), ([1, 1, 2, 5, 9, 40], [3, 57]), ([1] * 30 + [1500, 999, 1001], [2500])])
def test_discovery_curve(spark, genes, kos):
    total = sum(genes)
    rows = [("genes", n) for n in genes] + [("kos", n) for n in kos]
    got = sorted(map(tuple, discovery_curve(spark.createDataFrame(rows, "kind string, rows long"), total, ["genes", "kos"]).collect()))
    assert [r[0] for r in got] == list(range(5, 101, 5))
    for percent, hits, *found in got:
        assert hits == total * percent // 100
        for mean, sizes in zip(found, (genes, kos)):
            missed = [Fraction(comb(total - n, hits), comb(total, hits)) for n in sizes]
            assert mean == pytest.approx(float(len(sizes) - sum(missed)), rel=1e-12, abs=1e-12)
    assert all(a[2] <= b[2] and a[3] <= b[3] for a, b in zip(got, got[1:]))
