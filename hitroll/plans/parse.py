"""The parse step: the raw count file and the five-field hit file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.operators.topk import global_rank
from hitroll.session import cut_lineage, new_run_dir
from hitroll.sources.files import write_count_file, write_hits_tsv
from hitroll.sources.hit_lines import (
    COMPLETE_FIELDS, LINE_KEY, counted_lines, data_lines, hits_tsv_rows, verbatim_hit_columns,
)
from hitroll.sources.tables import hit_lines


def raw_hit_counts(lines: DataFrame) -> DataFrame:
    """(rank, hits, cds): non-comment, non-blank lines per first token, short lines included.

    Ties on hits go to the token seen first in (file, line_no) order. The first
    occurrence is carried as min(struct(file, line_no)) through the same partial
    aggregation as the count, so no per-line sort is needed; the ranking sorts only
    one row per distinct token.
    """
    return first_token_counts(counted_lines(lines))


def first_token_counts(counted: DataFrame) -> DataFrame:
    """(rank, hits, cds) from distinct data lines (file, line_no, first)."""
    counts = counted.groupBy(F.col("first").alias("cds")).agg(
        F.count("*").alias("hits"), F.min(F.struct("file", "line_no")).alias("seen")
    )
    ranked = global_rank(counts, [F.desc("hits"), F.asc("seen")])
    return ranked.select("rank", "hits", "cds")


def raw_hit_count_file(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Count lines per first token and write the most-frequent-first count file."""
    counts = raw_hit_counts(hit_lines(spark, data_dir))
    path = out_path or new_run_dir(spark, "count_file")
    write_count_file(counts, path)
    return counts


def hits_tsv_file(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write query, subject, identity, E-value and bit score of complete lines as headerless TSV."""
    rows = cut_lineage(hits_tsv_rows(hit_lines(spark, data_dir)))
    path = out_path or new_run_dir(spark, "hits_tsv")
    write_hits_tsv(rows, path)
    return rows


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The distinct data lines with their tokens, written once for all outputs of a run."""
    spark = lines.sparkSession
    path = new_run_dir(spark, "data_lines")
    data_lines(lines).write.parquet(path)
    return spark.read.parquet(path)


def write_parse_files(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write the count file and the hit file of ``parsed_lines`` under ``out_dir``.

    Returns (output, path, rows): the count file and the hit file.
    """
    spark = parsed.sparkSession
    counts = first_token_counts(parsed.withColumn("first", F.col("toks")[0]))
    count_path = f"{out_dir}/gene_hit_counts.txt"
    write_count_file(counts, count_path)
    rows = parsed.filter(F.col("n_tok") >= COMPLETE_FIELDS).select(*LINE_KEY, *verbatim_hit_columns())
    tsv_path = f"{out_dir}/hits.tsv"
    write_hits_tsv(rows, tsv_path)
    return spark.createDataFrame(
        [("count_file", count_path), ("hits_tsv", tsv_path)], "output string, path string"
    ).join(
        spark.read.text(count_path).agg(F.count("*").alias("rows")).withColumn("output", F.lit("count_file"))
        .unionByName(spark.read.text(tsv_path).agg(F.count("*").alias("rows")).withColumn("output", F.lit("hits_tsv"))),
        "output",
    ).select("output", "path", F.col("rows").cast("bigint"))


def parse_alignment_output_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry point of the parse step over a data folder's aligner lines."""
    return write_parse_files(parsed_lines(hit_lines(spark, data_dir)), out_dir or new_run_dir(spark, "parse"))
