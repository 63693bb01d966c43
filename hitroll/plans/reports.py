"""Ranked reports, keyword search, row counts and the KO correlation matrix.

Every ranked report is a sort plus limit with an explicit tie-break, which plans as
TakeOrderedAndProject (each task keeps its top k; no global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.functions.text import matches_keyword, to_count
from hitroll.operators import tables as ops
from hitroll.operators.stats import correlation_matrix
from hitroll.operators.topk import top_k
from hitroll.plans import rollup
from hitroll.plans.database import row_counts
from hitroll.session import cut_lineage

TOP_K = 10
KEYWORD = "tumor"



def gene_order() -> list:
    return [F.desc("hits"), F.asc("cds")]


def ko_order() -> list:
    return [F.desc("total_hits"), F.asc("ko")]


def pair_order() -> list:
    return [F.desc("total_hits"), F.asc("ko"), F.asc("path"), F.asc_nulls_first("path_desc")]

PAIR_COLUMNS = ["ko", "total_cds", "total_hits", "ko_desc", "path", "path_desc"]


# Pure DataFrame forms, reused by the dashboard and the pipelines.

def top_genes_of(gene_hits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(gene_hits, gene_order(), k).select("cds", "hits", "description")


def top_kos_of(ko_hits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(ko_hits, ko_order(), k).select("ko", "total_cds", "total_hits", "ko_desc")


def top_pairs_of(pairs: DataFrame, k: int = TOP_K, keyword: str | None = None) -> DataFrame:
    if keyword is not None:
        pairs = pairs.filter(matches_keyword("ko_desc", keyword))
    return top_k(pairs, pair_order(), k).select(*PAIR_COLUMNS)


def gene_board(genes: DataFrame) -> DataFrame:
    return genes.select(F.col("cds").alias("Gene"), to_count("hits").alias("Hits"))


def ko_board(kos: DataFrame) -> DataFrame:
    return kos.select(F.col("ko").alias("KO"), to_count("total_hits").alias("Hits"))


def pathway_board(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        to_count("total_hits").alias("Hits"), F.col("path").alias("Pathway"), F.col("path_desc").alias("Description")
    )


def pair_board(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("ko").alias("KO"),
        to_count("total_hits").alias("Hits"),
        F.col("ko_desc").alias("Description"),
        F.col("path").alias("Pathway"),
        F.col("path_desc").alias("Path_Desc"),
    )


def keyword_kos_of(ko_hits: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    return ko_hits.filter(matches_keyword("ko_desc", keyword))


# Jobs over a data folder.

def top_genes_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genes with the most hits, with descriptions."""
    return top_genes_of(rollup.hsa_count(spark, data_dir))


def top_kos_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten KOs with the most summed hits, with gene counts and descriptions."""
    return top_kos_of(rollup.ko_hits(spark, data_dir))


def ko_pathways_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten KO-pathway rows whose KO has the most hits, all columns."""
    return top_pairs_of(rollup.pathway_pairs(spark, data_dir))


def keyword_ko_pathways_full(spark: SparkSession, data_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """The ten KO-pathway rows with most hits among KOs whose description mentions the keyword."""
    return top_pairs_of(rollup.pathway_pairs(spark, data_dir), keyword=keyword)


def top_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: Gene, Hits for the ten genes with the most hits."""
    return gene_board(top_genes_full(spark, data_dir))


def top_kos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: KO, Hits for the ten KOs with the most summed hits."""
    return ko_board(top_kos_full(spark, data_dir))


def top_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: pathway rows ranked by their KO's hits, not grouped by pathway."""
    return pathway_board(ko_pathways_full(spark, data_dir))


def ko_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: top KO-pathway rows with KO and pathway descriptions."""
    return pair_board(ko_pathways_full(spark, data_dir))


def keyword_ko_pathways(spark: SparkSession, data_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Dashboard table: top KO-pathway rows among keyword-matching KOs."""
    return pair_board(keyword_ko_pathways_full(spark, data_dir, keyword))


def keyword_kos(spark: SparkSession, data_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Every KO with hits whose description mentions the keyword (case and accents ignored)."""
    return keyword_kos_of(rollup.ko_hits(spark, data_dir), keyword)


def ko_pathway_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """KO totals joined with every pathway row of the KO, no limit."""
    return rollup.pathway_pairs(spark, data_dir)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of hsa_count, ko_hits and KOmap."""
    # The KO table starts from the gene table, so the aligner lines are parsed once.
    genes = cut_lineage(rollup.hsa_count(spark, data_dir))
    gene_kos = ops.gene_ko_table(rollup.gene_ko_list(spark, data_dir), genes)
    tables = {
        "hsa_count": genes,
        "ko_hits": ops.ko_hit_table(gene_kos, rollup.ko_description(spark, data_dir)),
        "KOmap": rollup.komap(spark, data_dir),
    }
    return row_counts(tables, ["hsa_count", "ko_hits", "KOmap"])


def ko_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of total_cds and total_hits over all KOs."""
    return correlation_matrix(rollup.ko_hits(spark, data_dir), ["total_cds", "total_hits"])


def all_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gene with its hits, most hits first (a full, range-partitioned sort)."""
    return gene_board(rollup.hsa_count(spark, data_dir).orderBy(*gene_order()))


def all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded hit with identity, E-value and score."""
    return rollup.result_blast(spark, data_dir).select(
        F.col("cds").alias("Query"),
        F.col("subject").alias("Subject"),
        F.col("identity").alias("Identity"),
        F.col("evalue").alias("E_Value"),
        F.col("score").alias("BitScore"),
    )
