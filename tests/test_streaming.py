"""Streaming and incremental jobs: restart safety and re-applied batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from hitroll.operators.tables import gene_hit_counts
from hitroll.plans import rollup
from hitroll.plans.audits import gene_sequences, read_sequences
from hitroll.streaming import jobs, merge
from hitroll.streaming.align_stream import stream_align_reads
from tests.conftest import rows_of


def test_rerun_resumes_without_double_counting(spark, sf_small):
    root = tempfile.mkdtemp(prefix="hitroll-stream-")
    first = rows_of(jobs.stream_gene_hit_counts(spark, sf_small, root=root))
    again = rows_of(jobs.stream_gene_hit_counts(spark, sf_small, root=root))
    assert first == again
    assert sum(h for _, h in first) == rollup.result_blast(spark, sf_small).count()


def test_reapplied_batch_changes_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="hitroll-merge-")
    lines = spark.read.parquet(f"{sf_small}/hit_lines.parquet")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    half = lines.filter(F.col("file").isin(files[: len(files) // 2]))
    merge.ingest_batch(spark, half, 0, root)
    merge.ingest_batch(spark, half, 1, root)  # the same batch applied a second time
    merge.ingest_batch(spark, lines, 2, root)  # everything, overlapping both
    merge.ingest_batch(spark, lines, 2, root)  # a replay of batch 2
    stored = merge.read_all(spark, f"{root}/hits", merge.TYPED_SCHEMA, by_folder=True)
    assert stored.count() == rollup.result_blast(spark, sf_small).count()
    assert stored.groupBy("file", "line_no").count().filter("count > 1").count() == 0


def test_watermark_job_counts_at_most_the_unbounded_job(spark, sf_small):
    closed = {(str(r.window_start), r.cds): r.lines for r in jobs.stream_hourly_gene_hits_watermark(
        spark, sf_small, root=tempfile.mkdtemp(prefix="hitroll-wm-")).collect()}
    full = {(str(r.window_start), r.cds): r.lines for r in jobs.stream_hourly_gene_hits(
        spark, sf_small, root=tempfile.mkdtemp(prefix="hitroll-hr-")).collect()}
    assert closed
    assert all(k in full and v <= full[k] for k, v in closed.items())


def test_running_counts_over_partial_repeated_and_replayed_batches(spark, sf_small):
    root = tempfile.mkdtemp(prefix="hitroll-counts-")
    step = jobs._count_handler(root)
    lines = spark.read.parquet(f"{sf_small}/hit_lines.parquet")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    first = lines.filter(F.col("file").isin(files[: len(files) // 3]))
    step(first, 0)
    step(first, 1)  # the same files delivered again
    step(lines, 2)  # everything, overlapping what came before
    step(lines, 2)  # a replay of batch 2 after a failure
    got = rows_of(merge.latest_snapshot(spark, f"{root}/gene_counts", jobs.COUNTS_SCHEMA))
    want = rows_of(rollup.hsa_count(spark, sf_small).select("cds", "hits"))
    assert got == want


def test_parts_that_arrive_later_are_counted_once(spark, sf_small, tmp_path):
    root = tempfile.mkdtemp(prefix="hitroll-parts-")
    lines = spark.read.parquet(f"{sf_small}/hit_lines.parquet")
    for part in range(2):
        own = lines.filter(F.pmod(F.xxhash64("file", "line_no"), F.lit(2)) == part)
        own.write.mode("append").parquet(f"{tmp_path}/hit_lines.parquet")
        got = rows_of(jobs.stream_gene_hit_counts(spark, str(tmp_path), root=root))
        assert got == rows_of(gene_hit_counts(rollup.hit_genes(spark, str(tmp_path))))
    assert got == rows_of(rollup.hsa_count(spark, sf_small).select("cds", "hits"))


def test_named_tables_hold_the_merged_rows(spark, sf_small):
    got = rows_of(jobs.incremental_ko_hits_refresh(spark, sf_small, root=tempfile.mkdtemp(prefix="hitroll-named-")))
    assert got == rows_of(rollup.ko_hits(spark, sf_small)) == rows_of(spark.table("hitroll.ko_hits"))
    assert rows_of(spark.table("hitroll.hsa_count")) == rows_of(rollup.hsa_count(spark, sf_small))
