"""Laws the jobs must keep, checked on the tables and on re-partitioned inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hitroll.operators import tables as ops
from hitroll.plans import rollup
from hitroll.plans.parse import raw_hit_counts
from hitroll.sources import annotations as ann
from hitroll.sources.hit_lines import load_blast_hits
from hitroll.sources.tables import hit_lines, read_table
from tests.conftest import rows_of


def test_gene_counts_sum_to_hit_rows(spark, odd_dir):
    hits = rollup.result_blast(spark, odd_dir)
    genes = rollup.hsa_count(spark, odd_dir)
    assert genes.agg(F.sum("hits")).first()[0] == hits.count()


def test_raw_counts_cover_complete_counts(spark, odd_dir):
    from hitroll.sources.hit_lines import complete_tokens, distinct_lines

    lines = hit_lines(spark, odd_dir)
    raw = {r.cds: r.hits for r in raw_hit_counts(lines).collect()}
    complete = distinct_lines(complete_tokens(lines).select("file", "line_no", F.get("toks", 0).alias("t")))
    per_token = complete.groupBy("t").count().collect()
    assert per_token
    assert all(raw[r.t] >= r["count"] for r in per_token)


def test_update_joins_keep_row_counts(spark, odd_dir):
    gene_ko = ann.load_gene_ko_list(read_table(spark, odd_dir, "gene_ko"))
    counts = ops.gene_hit_counts(rollup.result_blast(spark, odd_dir))
    assert ops.attach_hits(gene_ko, counts).count() == gene_ko.count()
    desc = ann.load_gene_descriptions(read_table(spark, odd_dir, "gene_desc"))
    assert ops.describe_genes(counts, desc).count() == counts.count()


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    lines = hit_lines(spark, sf_small)
    desc = ann.load_gene_descriptions(read_table(spark, sf_small, "gene_desc"))
    base = rows_of(ops.gene_hit_table(load_blast_hits(lines), desc))
    for n in (1, 3, 17):
        shuffled = lines.repartition(n, F.rand(seed=n))
        assert rows_of(ops.gene_hit_table(load_blast_hits(shuffled), desc)) == base
    ranks = rows_of(raw_hit_counts(lines))
    assert rows_of(raw_hit_counts(lines.repartition(7, F.rand(seed=1)))) == ranks
