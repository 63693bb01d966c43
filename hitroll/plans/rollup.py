"""Lazy construction of the seven analysis tables from a data folder.

Each function returns a DataFrame over the input tables of ``data_dir``; nothing
runs until a caller writes or collects. Jobs that reuse a table several times save
it first (see ``plans.database``) instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitroll.operators import tables as ops
from hitroll.sources import annotations as ann
from hitroll.sources.hit_lines import load_blast_hits, load_hit_genes
from hitroll.sources.tables import hit_lines, read_table


def result_blast(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_blast_hits(hit_lines(spark, data_dir))


def hsa_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.load_gene_descriptions(read_table(spark, data_dir, "gene_desc"))


def gene_ko_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.load_gene_ko_list(read_table(spark, data_dir, "gene_ko"))


def ko_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.load_ko_descriptions(read_table(spark, data_dir, "ko_desc"))


def komap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.load_ko_pathways(read_table(spark, data_dir, "ko_paths"))


def hit_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line_no, cds) of every loaded hit: all that counting hits needs."""
    return load_hit_genes(hit_lines(spark, data_dir))


def hsa_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gene_hit_table(hit_genes(spark, data_dir), hsa_description(spark, data_dir))


def hsa_ko(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ops.gene_hit_counts(hit_genes(spark, data_dir))
    return ops.gene_ko_table(gene_ko_list(spark, data_dir), counts)


def ko_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ko_hit_table(hsa_ko(spark, data_dir), ko_description(spark, data_dir))


def pathway_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ko_pathway_pairs(ko_hits(spark, data_dir), komap(spark, data_dir))
