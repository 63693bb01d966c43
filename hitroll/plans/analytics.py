"""Approximate summaries, read-sharing graphs and multi-mapping read resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.operators import sketches
from hitroll.operators.em import em_shares
from hitroll.operators.graph import connected_components, shared_member_edges
from hitroll.plans import rollup
from hitroll.session import cut_lineage


def approx_distinct_reads_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: exact hit lines and an estimate of distinct reads hit (HyperLogLog++)."""
    return sketches.distinct_per_group(rollup.result_blast(spark, data_dir), "cds", "subject", "reads_est")


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hit lines and an estimate of distinct reads with any hit, in one pass."""
    return sketches.distinct_overall(rollup.result_blast(spark, data_dir), "subject")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: median, 90th and 99th percentile score from a quantile sketch."""
    return sketches.quantiles_per_group(rollup.result_blast(spark, data_dir), "cds", "score")


def approx_heavy_hitter_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes holding at least one percent of all hits."""
    return sketches.heavy_hitters(rollup.result_blast(spark, data_dir), "cds", 0.01)


def gene_read_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes linked through shared reads, grouped into connected components."""
    # Distinct (gene, read) pairs are all the graph needs; store them once so the
    # nodes, the edges and every round read them instead of re-parsing lines.
    pairs = cut_lineage(rollup.result_blast(spark, data_dir).select("cds", "subject").distinct())
    nodes = pairs.select(F.col("cds").alias("id")).distinct()
    comp = connected_components(nodes, shared_member_edges(pairs, "cds", "subject"))
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("cds"), "component", "size")


def multimap_read_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional hits per gene after sharing multi-gene reads by estimated abundance."""
    return em_shares(rollup.result_blast(spark, data_dir).select("cds", "subject"))
