"""A small hand-built run whose expected values follow from the loading rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitroll.operators import tables as ops
from hitroll.operators.stats import correlation_matrix, linear_fit
from hitroll.plans import reports as R
from hitroll.plans.parse import raw_hit_counts
from hitroll.sources import annotations as ann
from hitroll.sources.hit_lines import hits_tsv_rows, load_blast_hits

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)

# Invented aligner output: a comment, a blank line, an indented '#', a short line,
# a 13-field line, a fractional and an exponent score, and one repeated delivery.
LINES = [
    ("a.tab", 1, "# a comment line"),
    ("a.tab", 2, "hsa:2 r1 99.00 100 1 0 1 100 1 100 1e-50 198"),
    ("a.tab", 3, "hsa:1\tr2\t97.12\t100\t1\t0\t1\t100\t1\t100\t2e-40\t52.5"),
    ("a.tab", 4, "hsa:1 r2 100.00 100 0 0 1 100 1 100 0.0 1.234e+04\r"),
    ("a.tab", 5, "hsa:2 r3 98.50 100 1 0 1 100 1 100 3e-45 180.4 extra"),
    ("a.tab", 6, "hsa:3 r4"),
    ("a.tab", 7, "hsa:4 r5 97.00 100 3 0 1 100 1 100 1e-30 160"),
    ("a.tab", 8, "   "),
    ("a.tab", 9, "  # checkpoint"),
    ("a.tab", 7, "hsa:4 r5 97.00 100 3 0 1 100 1 100 1e-30 160"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(
        [(f, n, T0, line) for f, n, line in LINES], "file string, line_no bigint, aligned_at timestamp, line string"
    )


@pytest.fixture()
def annotations(spark):
    gd = spark.createDataFrame(
        [(1, "hsa:1", "alpha"), (2, "hsa:2", "beta"), (3, "hsa:2", "beta variant\r"), (4, "hsa:9", "unused")],
        "line_no bigint, cds string, description string",
    )
    gk = spark.createDataFrame(
        [(1, "hsa:1", "KO1"), (2, "hsa:2", "KO1"), (3, "hsa:2", "KO2"), (4, "hsa:2", "KO2"), (5, "hsa:3", "KO3"),
         (6, "hsa:4", "KO2"), (7, "hsa:4", "KO4\r")],
        "line_no bigint, cds string, ko string",
    )
    kd = spark.createDataFrame(
        [(1, "KO1", "Tumor protein"), (2, "KO1", "ignored duplicate"), (3, "KO4", "kinase"), (4, "KO5", None),
         (5, "KO5", "later text")],
        "line_no bigint, ko string, description string",
    )
    kp = spark.createDataFrame(
        [(1, "map1", "KO1", "Cell cycle"), (2, "map2", "KO1", "Apoptosis"), (3, "map3", "KO3", "Glycolysis"),
         (4, "map4", "KO2", "tumor signalling")],
        "line_no bigint, path string, ko string, path_desc string",
    )
    return gd, gk, kd, kp


def test_raw_counts_rank_by_first_seen(lines):
    got = [tuple(r) for r in raw_hit_counts(lines).orderBy("rank").collect()]
    assert got == [(1, 2, "hsa:2"), (2, 2, "hsa:1"), (3, 1, "hsa:3"), (4, 1, "hsa:4"), (5, 1, "#")]


def test_typed_hits(lines):
    hits = {r.line_no: r for r in load_blast_hits(lines).collect()}
    assert sorted(hits) == [2, 3, 4, 5, 7]
    assert [hits[n].score for n in sorted(hits)] == [198, 53, 12340, 180, 160]
    assert hits[3].identity == 97.12 and hits[4].evalue == "0.0"


def test_hits_tsv_is_verbatim(lines):
    row = hits_tsv_rows(lines).filter(F.col("line_no") == 4).first()
    assert (row.cds, row.identity, row.evalue, row.score) == ("hsa:1", "100.00", "0.0", "1.234e+04")


def test_rollup_tables(lines, annotations):
    gd, gk, kd, kp = annotations
    desc = ann.load_gene_descriptions(gd)
    genes = ops.gene_hit_table(load_blast_hits(lines), desc)
    assert sorted(tuple(r) for r in genes.collect()) == [
        ("hsa:1", 2, "alpha"), ("hsa:2", 2, "beta"), ("hsa:4", 1, None)
    ]
    gene_ko = ops.gene_ko_table(ann.load_gene_ko_list(gk), genes)
    assert gene_ko.count() == 6
    ko_hits = ops.ko_hit_table(gene_ko, ann.load_ko_descriptions(kd))
    assert sorted(tuple(r) for r in ko_hits.collect()) == [
        ("KO1", 2, 4, "Tumor protein"), ("KO2", 2, 5, None), ("KO4", 1, 1, "kinase")
    ]
    pairs = ops.ko_pathway_pairs(ko_hits, ann.load_ko_pathways(kp))
    board = [tuple(r) for r in R.pathway_board(R.top_pairs_of(pairs)).collect()]
    assert board == [(5, "map4", "tumor signalling"), (4, "map1", "Cell cycle"), (4, "map2", "Apoptosis")]
    keyword = [(r.ko, r.path) for r in R.top_pairs_of(pairs, keyword="tumor").collect()]
    assert keyword == [("KO1", "map1"), ("KO1", "map2")]
    corr = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(ko_hits, ["total_cds", "total_hits"]).collect()}
    assert corr[("total_cds", "total_cds")] == 1.0
    assert corr[("total_cds", "total_hits")] == pytest.approx(21 / 468**0.5, abs=1e-9)
    assert corr[("total_hits", "total_cds")] == corr[("total_cds", "total_hits")]


def test_first_ko_description_wins_even_if_null(spark, annotations):
    kd = annotations[2]
    rows = {r.ko: (r.line_no, r.description) for r in ann.load_ko_descriptions(kd).collect()}
    assert rows == {"KO1": (1, "Tumor protein"), "KO4": (3, "kinase"), "KO5": (4, None)}


def test_keyword_ignores_case_and_accents(spark):
    # Invented descriptions covering case, accents, inner words and spelling variants.
    df = spark.createDataFrame(
        [("Tumor",), ("TUMÓR",), ("antitumoral",), ("tumour",), (None,)], "ko_desc string"
    )
    got = [r.ko_desc for r in R.keyword_kos_of(df.select("ko_desc")).collect()]
    assert sorted(got) == ["TUMÓR", "Tumor", "antitumoral"]


def test_correlation_edge_cases(spark):
    const = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(const, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None
    one = spark.createDataFrame([(1, 2)], "a int, b int")
    assert all(r.corr is None for r in correlation_matrix(one, ["a", "b"]).collect())
    empty = spark.createDataFrame([], "a int, b int")
    assert correlation_matrix(empty, ["a", "b"]).count() == 0
    fit = linear_fit(spark.createDataFrame([(1, 3), (2, 5), (3, 7)], "x int, y int"), "x", "y").first()
    assert (fit.n, fit.slope, fit.intercept) == (3, pytest.approx(2.0), pytest.approx(1.0))
    assert fit.r2 == pytest.approx(1.0)
    none = linear_fit(empty.select(F.col("a").alias("x"), F.col("b").alias("y")), "x", "y").first()
    assert none.n == 0 and none.slope is None and none.r2 is None


def test_empty_input_gives_typed_empty_reports(spark):
    lines = spark.createDataFrame([("f", 1, None, "# only a comment")], "file string, line_no bigint, aligned_at timestamp, line string")
    genes = ops.gene_hit_table(load_blast_hits(lines), spark.createDataFrame([], "line_no bigint, cds string, description string"))
    board = R.gene_board(R.top_genes_of(genes))
    assert board.count() == 0
    assert board.schema.simpleString() == "struct<Gene:string,Hits:bigint>"
