"""Whole runs: idempotent rebuilds, dashboard data and the two end-to-end pipelines."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F
from hitroll.plans import database, pipeline, reports
from hitroll.plans.audits import gene_sequences, read_sequences
from hitroll.plans.parse import raw_hit_counts
from hitroll.sources.tables import hit_lines
from tests.conftest import rows_of


def _tables(spark):
    return {n: rows_of(spark.table(f"hitroll.{n}")) for n in
            ["result_blast", "hsa_count", "hsa_description", "hsa_ko", "ko_hits", "ko_description", "KOmap"]}


def test_rebuild_is_idempotent_and_matches_jobs(spark, sf_small):
    first = {r.table_name: r.row_count for r in database.rebuild_database(spark, sf_small).collect()}
    tables = _tables(spark)
    again = {r.table_name: r.row_count for r in database.rebuild_database(spark, sf_small).collect()}
    assert first == again and _tables(spark) == tables
    assert tables["hsa_count"] == rows_of(database.rollup.hsa_count(spark, sf_small))
    assert tables["ko_hits"] == rows_of(database.rollup.ko_hits(spark, sf_small))
    assert first["KOmap"] == spark.read.parquet(f"{sf_small}/ko_paths.parquet").count()


def test_dashboard_rows_match_the_report_jobs(spark, sf_small):
    dash = pipeline.dashboard_report_data(spark, sf_small)
    genes = [(r.name, r.hits) for r in dash.filter(F.col("report") == "Top Genes by Hits").orderBy("position").collect()]
    assert genes == [tuple(r) for r in reports.top_genes(spark, sf_small).collect()]
    pairs = [(r.name, r.hits, r.description, r.pathway, r.path_desc)
             for r in dash.filter(F.col("report") == "KO vs Pathways").orderBy("position").collect()]
    assert pairs == [tuple(r) for r in reports.ko_pathways(spark, sf_small).collect()]
    corr = {(r.name, r.col_b): r.corr for r in dash.filter(F.col("report").startswith("Correlation")).collect()}
    assert corr == {(r.col_a, r.col_b): r.corr for r in reports.ko_correlation(spark, sf_small).collect()}


def test_text_run_writes_files_and_reports(spark, sf_small, tmp_path):
    out = str(tmp_path / "run")
    dash = rows_of(pipeline.alignment_text_to_reports(spark, sf_small, out))
    assert dash == rows_of(pipeline.dashboard_report_data(spark, sf_small))
    counted = sum(1 for f in glob.glob(out + "/gene_hit_counts.txt/part-*") for _ in open(f))
    assert counted == raw_hit_counts(hit_lines(spark, sf_small)).count()
    tsv = sum(1 for f in glob.glob(out + "/hits.tsv/part-*") for _ in open(f))
    assert tsv == spark.table("hitroll.result_blast").count()


def test_run_from_text_files(spark, tmp_path):
    # Made-up aligner output and lists.
    hits = tmp_path / "hits" / "run1"
    hits.mkdir(parents=True)
    line = "{}\t{}\t99.0\t100\t1\t0\t1\t100\t1\t100\t1e-5\t150\n"
    (hits / "a.tab").write_text("# comment\n" + line.format("g1", "r1") + line.format("g1", "r2") + "g2\tcut short\n")
    (hits / "b.tab").write_text(line.format("g2", "r1"))
    texts = {"gene_desc": "g1\tfirst\\tgene\n", "gene_ko": "g1\tK1\ng2\tK1\n", "ko_desc": "K1\tTumor growth\n", "ko_paths": "m1\tK1\t\\N\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    lists = pipeline.read_lists(spark, **{name: str(tmp_path / name) for name in texts})
    rows = pipeline.text_files_to_reports(spark, str(hits), lists, str(tmp_path / "out")).collect()
    assert [(r.name, r.hits) for r in rows if r.report == "top_genes"] == [("g1", 2), ("g2", 1)]
    assert [(r.name, r.hits, r.pathway, r.path_desc) for r in rows if r.report == "keyword_ko_pathways"] == [("K1", 3, "m1", None)]
    assert rows_of(spark.table("hitroll.hsa_count")) == [("g1", 2, "first\tgene"), ("g2", 1, None)]
    counts = "".join(open(f).read() for f in sorted(glob.glob(f"{tmp_path}/out/gene_hit_counts.txt/part-*")))
    assert sorted(counts.splitlines()) == ["2 g1", "2 g2"]
