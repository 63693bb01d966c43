"""Operators checked against brute force or exact round trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hitroll.operators import em, sketches
from hitroll.operators.em import em_shares
from hitroll.operators.graph import connected_components, shared_member_edges
from hitroll.operators.topk import global_rank, top_n_per_group
from hitroll.sources.fasta import read_fasta, write_fasta
from hitroll.sources.files import read_text_lines, read_tsv


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = [(r.rank, r.k) for r in global_rank(df, [F.desc("v"), F.asc("k")]).collect()]
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert sorted(got) == want


def test_top_n_per_group_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", f"g{i}", rnd.randint(0, 50)) for i in range(2000)] + [("cold", f"c{i}", i) for i in range(2)]
    df = spark.createDataFrame(rows, "grp string, item string, v int")
    got = sorted((r.grp, r.rank, r.item) for r in top_n_per_group(df, ["grp"], [F.desc("v"), F.asc("item")], 3).collect())
    want = []
    for g in ("cold", "hot"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_components_match_brute_force(spark):
    # Genes sharing reads: two families and one loner.
    pairs = [("g1", "r1"), ("g2", "r1"), ("g2", "r2"), ("g3", "r2"), ("g4", "r3"), ("g5", "r3"), ("g6", "r4")]
    df = spark.createDataFrame(pairs, "cds string, subject string")
    nodes = df.select(F.col("cds").alias("id")).distinct()
    got = {r.id: r.component for r in connected_components(nodes, shared_member_edges(df, "cds", "subject")).collect()}
    assert got == {"g1": "g1", "g2": "g1", "g3": "g1", "g4": "g4", "g5": "g4", "g6": "g6"}


def test_em_conserves_hits_and_favours_abundant_genes(spark):
    # g1 has many unique reads, g2 few; a shared read should lean towards g1.
    rows = [("g1", f"u{i}") for i in range(9)] + [("g2", "v0"), ("g1", "s"), ("g2", "s")]
    out = {r.cds: r for r in em_shares(spark.createDataFrame(rows, "cds string, subject string")).collect()}
    assert out["g1"].em_hits + out["g2"].em_hits == pytest.approx(len(rows))
    assert out["g1"].em_hits > 9.5 and out["g2"].em_hits < 1.5
    assert out["g1"].unique_lines == 9 and out["g2"].unique_lines == 1


def test_sketch_bounds(spark):
    rows = [(f"g{i % 5}", f"read{i}", i % 97) for i in range(20000)]
    df = spark.createDataFrame(rows, "cds string, subject string, score int")
    est = {r.cds: r.reads_est for r in sketches.distinct_per_group(df, "cds", "subject", "reads_est").collect()}
    assert all(abs(v - 4000) <= 0.05 * 4000 for v in est.values())
    one = sketches.distinct_overall(df, "subject").first()
    assert one.hit_lines == 20000 and abs(one.reads_est - 20000) <= 0.02 * 20000
    q = {r.cds: r for r in sketches.quantiles_per_group(df, "cds", "score").collect()}
    for g, r in q.items():
        scores = sorted(s for c, _, s in rows if c == g)
        n = len(scores)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            target = math.ceil(p * n)
            lo = scores.index(v) + 1
            hi = n - scores[::-1].index(v)
            assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)
    empty = sketches.distinct_overall(df.limit(0), "subject").first()
    assert (empty.hit_lines, empty.reads_est) == (0, 0.0)


def test_text_lines_are_numbered_exactly(spark, tmp_path):
    p = tmp_path / "aln.txt"
    p.write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [(r.line_no, r.line) for r in read_text_lines(spark, str(p)).orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, f"line {i}") for i in range(1, 2001)]


def test_tsv_load_rules(spark, tmp_path):
    p = tmp_path / "list.tsv"
    p.write_bytes(b'a\t\\N\nb\t\nc\t"q"\td\r\ne\n\n')
    rows = [tuple(r) for r in read_tsv(spark, str(p), ["k", "v"]).orderBy("line_no").collect()]
    assert [r[1:] for r in rows] == [("a", None), ("b", ""), ("c", '"q"'), ("e", None)]


def test_fasta_round_trip(spark, tmp_path):
    recs = [("g1 first > gene", "ACGTACGTTT" * 13), ("g2", "acgtn" * 3), ("g3 empty", "")]
    src = spark.createDataFrame(recs, "header string, seq string")
    out = str(tmp_path / "fa")
    write_fasta(src, out, width=60)
    got = {r.id: (r.header, r.seq, r.length) for r in read_fasta(spark, out).collect()}
    assert got["g1"] == ("g1 first > gene", "ACGTACGTTT" * 13, 130)
    assert got["g2"] == ("g2", "ACGTN" * 3, 15)
    assert got["g3"] == ("g3 empty", "", 0)


def test_distinct_estimates_within_bounds_on_tables(spark, sf_small, odd_dir):
    from hitroll.plans import analytics, audits, rollup

    for d in (sf_small, odd_dir):
        exact = {r.cds: r.distinct_reads for r in audits.distinct_reads_per_gene(spark, d).collect()}
        est = {r.cds: r for r in analytics.approx_distinct_reads_per_gene(spark, d).collect()}
        assert set(est) == set(exact)
        assert all(abs(est[g].reads_est - v) <= 0.05 * v for g, v in exact.items())
        total = analytics.approx_distinct_subjects(spark, d).first()
        hits = rollup.result_blast(spark, d)
        assert total.hit_lines == hits.count()
        true = hits.select("subject").distinct().count()
        assert abs(total.reads_est - true) <= 0.02 * true


def test_components_on_a_long_chain_and_random_graphs(spark):
    rnd = random.Random(9)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(120)]
    graphs = [chain] + [
        [(f"v{rnd.randint(0, 60):02d}", f"v{rnd.randint(0, 60):02d}") for _ in range(45)] for _ in range(3)
    ]
    for edges in graphs:
        ids = sorted({x for e in edges for x in e} | {"zz_alone"})
        parent = {x: x for x in ids}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in edges:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
        want = {x: find(x) for x in ids}
        nodes = spark.createDataFrame([(x,) for x in ids], "id string")
        e = spark.createDataFrame(edges, "src string, dst string")
        got = {r.id: r.component for r in connected_components(nodes, e).collect()}
        assert got == want


def test_em_result_does_not_depend_on_unrelated_genes(spark):
    rows = [("a", f"a{i}") for i in range(3)] + [("b", "b0")] + [(g, f"s{i}") for i in range(40) for g in "ab"]
    other = [("z", f"z{i}") for i in range(5000)]
    solved = [
        {r.cds: r.em_hits for r in em_shares(spark.createDataFrame(x, "cds string, subject string")).collect()}
        for x in (rows, rows + other)
    ]
    assert solved[1].pop("z") == 5000
    assert solved[0] == pytest.approx(solved[1])
    # At the fixed point the shared hits are split as the genes' own: three to one.
    assert solved[0]["a"] == pytest.approx(84 * 3 / 4, rel=1e-4)


def test_large_groups_are_solved_as_small_ones(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(f"{family}{g}", f"{family}u{g}.{i}") for family in "ab" for g in range(5) for i in range(10 * g + 20)]
    rows += [(f"{family}{g}", f"{family}s{i}") for family in "ab" for i in range(12) for g in rng.sample(range(5), 2)]
    rows += [("c0", "c"), ("c1", "c"), ("alone", "x")]
    hits = spark.createDataFrame(rows, "cds string, subject string")
    small = {r.cds: r for r in em_shares(hits).collect()}
    # Of the three groups two are now large.
    monkeypatch.setattr(em, "LARGE", 4)
    large = {r.cds: r for r in em_shares(hits).collect()}
    assert {g: r.em_hits for g, r in large.items()} == pytest.approx({g: r.em_hits for g, r in small.items()})
    assert {g: r.rounds for g, r in large.items()} == {g: r.rounds for g, r in small.items()}


def test_gene_counts_shuffle_only_the_line_and_its_gene(spark, sf_small):
    from hitroll.plans import rollup

    plan = rollup.hsa_count(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "DECIMAL" not in plan.upper() and "subject" not in plan
