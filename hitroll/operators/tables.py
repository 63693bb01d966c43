"""The gene and KO roll-up: hits -> hsa_count -> hsa_ko -> ko_hits -> pathway pairs.

Every step aggregates before it joins. The hit table is the only input that grows
with the data; it is reduced to one row per gene (partial aggregation on the map
side, so a gene holding a third of all lines costs one row per task, not one hot
reducer) before it meets the annotation catalogs. Everything after that is
catalog-sized, and Catalyst picks broadcast joins from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.sources.annotations import gene_description_choice


def gene_hit_counts(hits: DataFrame) -> DataFrame:
    """(cds, hits): loaded hit rows per gene, not distinct reads."""
    return hits.groupBy("cds").agg(F.count("*").alias("hits"))


def describe_genes(counts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Attach one description per gene; unmatched genes get NULL and no rows are added."""
    return counts.join(gene_description_choice(descriptions), "cds", "left").select(
        "cds", "hits", "description"
    )


def gene_hit_table(hits: DataFrame, descriptions: DataFrame) -> DataFrame:
    """hsa_count: (cds, hits, description) for every gene with at least one hit."""
    return describe_genes(gene_hit_counts(hits), descriptions)


def attach_hits(gene_ko: DataFrame, gene_hits: DataFrame) -> DataFrame:
    """Copy each gene's hits onto its KO rows; rows of genes without hits keep their value.

    An update-join: the row count never changes (gene_hits has one row per cds).
    """
    return gene_ko.join(gene_hits.select("cds", F.col("hits").alias("_new")), "cds", "left").select(
        "line_no", "cds", "ko", F.coalesce(F.col("_new"), F.col("hits")).alias("hits")
    )


def drop_unhit(gene_ko: DataFrame) -> DataFrame:
    """Delete rows whose hits are 0; NULL hits are not equal to 0 and stay."""
    return gene_ko.filter(~F.col("hits").eqNullSafe(0))


def gene_ko_table(gene_ko: DataFrame, gene_hits: DataFrame) -> DataFrame:
    """hsa_ko after the update: attach each gene's hits, then drop rows with zero hits.

    ``gene_ko`` is the loaded list (line_no, cds, ko, hits). With the default 0 in
    the list this keeps exactly the assignments of genes with hits; a pair listed
    twice stays twice.
    """
    return drop_unhit(attach_hits(gene_ko, gene_hits))


def ko_totals(gene_ko_hits: DataFrame) -> DataFrame:
    """(ko, total_cds, total_hits): exact distinct genes and summed hits per KO."""
    return gene_ko_hits.groupBy("ko").agg(
        F.count_distinct("cds").alias("total_cds"), F.sum("hits").cast("bigint").alias("total_hits")
    )


def describe_kos(totals: DataFrame, ko_descriptions: DataFrame) -> DataFrame:
    """Attach the KO's first listed description (ko_description is already one row per ko)."""
    return totals.join(
        ko_descriptions.select("ko", F.col("description").alias("ko_desc")), "ko", "left"
    ).select("ko", "total_cds", "total_hits", "ko_desc")


def ko_hit_table(gene_ko_hits: DataFrame, ko_descriptions: DataFrame) -> DataFrame:
    """ko_hits: (ko, total_cds, total_hits, ko_desc) for every KO with a hit gene."""
    return describe_kos(ko_totals(gene_ko_hits), ko_descriptions)


def ko_pathway_pairs(ko_hits: DataFrame, ko_map: DataFrame) -> DataFrame:
    """Inner join of KO totals with pathway rows on exact ko; one row per pair."""
    return ko_hits.join(ko_map, "ko", "inner").select(
        "line_no", "ko", "total_cds", "total_hits", "ko_desc", "path", "path_desc"
    )
