"""Typed loads of the four annotation lists.

Each list arrives as rows (line_no, fields...) in file order. Ids are cut to the
widths of the tables they load into, a trailing carriage return is removed from the
last field, and text otherwise stays as written. The loads are narrow projections
over small, fixed catalogs, so they never shuffle on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.functions.text import (
    CDS_WIDTH,
    DESCRIPTION_WIDTH,
    KO_WIDTH,
    PATH_KO_WIDTH,
    PATH_WIDTH,
    fit_width,
    strip_cr,
)
from hitroll.sources.files import read_tsv


def _text(c: str, width: int) -> F.Column:
    return fit_width(strip_cr(c), width)


def load_gene_descriptions(gene_desc: DataFrame) -> DataFrame:
    """hsa_description: every row kept, (line_no, cds, description)."""
    return gene_desc.select(
        "line_no",
        fit_width("cds", CDS_WIDTH).alias("cds"),
        _text("description", DESCRIPTION_WIDTH).alias("description"),
    )


def load_gene_ko_list(gene_ko: DataFrame, keep_hits: bool = False) -> DataFrame:
    """hsa_ko as loaded: (line_no, cds, ko, hits); hits are 0 unless the list has them and they are kept."""
    return gene_ko.select(
        "line_no",
        fit_width("cds", CDS_WIDTH).alias("cds"),
        _text("ko", KO_WIDTH).alias("ko"),
        (F.col("hits") if keep_hits else F.lit(0)).cast("bigint").alias("hits"),
    )


def load_ko_descriptions(ko_desc: DataFrame) -> DataFrame:
    """ko_description keyed by ko: the first listed row of a repeated ko wins.

    The winner is the row with the smallest line_no; its description is kept even
    when it is NULL. ``min`` over a (line_no, description) struct picks it in one
    partial/final aggregation without a sort.
    """
    first = F.min(
        F.struct(F.col("line_no"), _text("description", DESCRIPTION_WIDTH).alias("description"))
    )
    return (
        ko_desc.groupBy(fit_width("ko", KO_WIDTH).alias("ko"))
        .agg(first.alias("w"))
        .select("ko", F.col("w.line_no").alias("line_no"), F.col("w.description").alias("description"))
    )


def load_ko_pathways(ko_paths: DataFrame) -> DataFrame:
    """KOmap: every row kept, (line_no, path, ko, path_desc)."""
    return ko_paths.select(
        "line_no",
        fit_width("path", PATH_WIDTH).alias("path"),
        fit_width("ko", PATH_KO_WIDTH).alias("ko"),
        _text("path_desc", DESCRIPTION_WIDTH).alias("path_desc"),
    )


def gene_description_choice(descriptions: DataFrame) -> DataFrame:
    """One description per cds: the smallest non-null text in code-point order.

    Input is a loaded hsa_description. Several descriptions never add rows.
    """
    return descriptions.groupBy("cds").agg(F.min("description").alias("description"))


# File forms: headerless tab-separated lists read with load semantics.

def read_gene_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """hsa_description from a (cds, description) list file."""
    return load_gene_descriptions(read_tsv(spark, path, ["cds", "description"]))


def read_gene_ko_list(spark: SparkSession, path: str) -> DataFrame:
    """hsa_ko as loaded from a (cds, ko[, hits]) list file.

    An absent third field takes the column default 0; an explicit ``\\N`` stays NULL.
    """
    raw = read_tsv(spark, path, ["cds", "ko", "hits"], keep_arity=True)
    hits = F.when(F.col("_arity") < 3, F.lit(0).cast("bigint")).otherwise(F.col("hits").try_cast("bigint"))
    return load_gene_ko_list(raw.withColumn("hits", hits), keep_hits=True)


def read_ko_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """ko_description from a (ko, description) list file; the first row of a key wins."""
    return load_ko_descriptions(read_tsv(spark, path, ["ko", "description"]))


def read_ko_pathways(spark: SparkSession, path: str) -> DataFrame:
    """KOmap from a (path, ko, path_desc) list file."""
    return load_ko_pathways(read_tsv(spark, path, ["path", "ko", "path_desc"]))
