"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from hitroll.llm import ranked_search

DOCS, QUERIES = "doc_id long, text string", "item_id long, text string"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(ranked_search.TERM, text or "")]


def _ranked(docs, queries, best=10):
    counts = [(key, Counter(_terms(text))) for key, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for key, text in queries:
        wanted.setdefault(key, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for key, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n // max(1, total)
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        out += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def _search(spark, docs, queries):
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS).repartition(3))
    got = ranked_search.search(index, spark.createDataFrame(queries, QUERIES)).collect()
    return sorted(map(tuple, got), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 60)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "İx", "x-y", "A.B", " ", "über_1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(900)]
    docs += [(901, None), (902, ""), (903, "... !"), (None, "w0 w1 w250"), (None, "É"), (904, "w7 " * 5000), *[(5, "w3 w4 same")] * 30]
    queries = [(i, text(25).upper()) for i in range(20)] + [(20, None), (21, "unheard of"), (22, "same"), (22, "w3"), (None, "w4 W4 w9"), (23, "É É")]
    assert _search(spark, docs, queries) == _ranked(docs, queries)


def test_no_documents_or_queries(spark):
    assert _search(spark, [], [(1, "a")]) == []
    assert _search(spark, [(1, "a"), (2, None)], []) == []
    assert _search(spark, [(1, None)], [(1, "a")]) == []


def test_best_documents_equal_full_sums(monkeypatch):
    monkeypatch.setattr(ranked_search, "WINDOW", 16)
    rng = np.random.default_rng(6)
    for _ in range(300):
        size = int(rng.integers(1, 600))
        lists, sums = [], np.zeros(size, np.int64)
        for part in rng.choice([0.01, 0.05, 0.3, 0.9], rng.integers(1, 9)):
            at = np.flatnonzero(rng.random(size) < part)
            if len(at):
                lists.append((at, rng.integers(1, rng.choice([3, 50]), len(at))))
                sums[at] += lists[-1][1]
        order = sorted(range(size), key=lambda d: (-sums[d], d))[:10]
        want = [(sums[d], d) for d in order if sums[d]]
        assert list(zip(*ranked_search.best_documents(lists, size, 10))) == want
