"""Whole runs: from aligner text, or from sequences, to files, tables and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.functions.text import to_count
from hitroll.operators.align import similarity_join
from hitroll.operators.stats import correlation_matrix
from hitroll.operators.tables import ko_pathway_pairs
from hitroll.plans import reports as R
from hitroll.plans.audits import gene_sequences, read_sequences
from hitroll.plans.database import annotation_lists, database_location, saved_tables, write_tables
from hitroll.plans.parse import parsed_lines, write_parse_files
from hitroll.session import cut_lineage, new_run_dir
from hitroll.sources.annotations import (
    read_gene_descriptions, read_gene_ko_list, read_ko_descriptions, read_ko_pathways,
)
from hitroll.sources.catalog import DEFAULT_DATABASE, ensure_database, save_table
from hitroll.sources.fasta import read_fasta
from hitroll.sources.files import read_alignment_text
from hitroll.sources.hit_lines import COMPLETE_FIELDS, LINE_KEY, typed_hit_columns
from hitroll.sources.tables import hit_lines

DASHBOARD_COLUMNS = "report string, position int, name string, hits bigint, description string, pathway string, path_desc string, col_b string, corr double"


def report_tables(tables: dict[str, DataFrame], k: int = R.TOP_K, keyword: str = R.KEYWORD) -> dict[str, DataFrame]:
    """The data behind the dashboard: five ranked tables and the correlation matrix."""
    pairs = ko_pathway_pairs(tables["ko_hits"], tables["KOmap"])
    return {
        "top_genes": R.gene_board(R.top_genes_of(tables["hsa_count"], k)),
        "top_kos": R.top_kos_of(tables["ko_hits"], k),
        "top_pathways": R.top_pairs_of(pairs, k),
        "ko_pathways": R.top_pairs_of(pairs, k),
        "keyword_ko_pathways": R.top_pairs_of(pairs, k, keyword),
        "ko_correlation": correlation_matrix(tables["ko_hits"], ["total_cds", "total_hits"]),
    }


def _ranked(df: DataFrame, order: list) -> DataFrame:
    # Ranked reports hold at most k rows, so a global window here is bounded.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dashboard_rows(rep: dict[str, DataFrame]) -> DataFrame:
    """All dashboard tables in one long DataFrame: (report, position, name, hits, ...)."""
    null_s, null_l, null_d = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")

    def shape(df: DataFrame, report: str, name, hits, desc, path, pdesc, col_b=null_s, corr=null_d) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"), "position", name.alias("name"), hits.alias("hits"), desc.alias("description"),
            path.alias("pathway"), pdesc.alias("path_desc"), col_b.alias("col_b"), corr.alias("corr"),
        )

    genes = _ranked(rep["top_genes"], [F.desc("Hits"), F.asc("Gene")])
    kos = _ranked(rep["top_kos"], R.ko_order())
    po = R.pair_order()
    paths = _ranked(rep["top_pathways"], po)
    pairs = _ranked(rep["ko_pathways"], po)
    kw = _ranked(rep["keyword_ko_pathways"], po)
    corr = _ranked(rep["ko_correlation"], [F.asc("col_a"), F.asc("col_b")])
    hits = F.coalesce(F.col("total_hits").cast("long"), F.lit(0).cast("long"))
    parts = [
        shape(genes, "Top Genes by Hits", F.col("Gene"), F.col("Hits"), null_s, null_s, null_s),
        shape(kos, "Top KOs by Hits", F.col("ko"), hits, F.col("ko_desc"), null_s, null_s),
        shape(paths, "Top Pathways by KO Hits", F.col("path"), hits, F.col("path_desc"), F.col("path"), F.col("path_desc")),
        shape(pairs, "KO vs Pathways", F.col("ko"), hits, F.col("ko_desc"), F.col("path"), F.col("path_desc")),
        shape(kw, "Keyword-related KOs", F.col("ko"), hits, F.col("ko_desc"), F.col("path"), F.col("path_desc")),
        shape(corr, "Correlation total_cds vs total_hits", F.col("col_a"), null_l, null_s, null_s, null_s, F.col("col_b"), F.col("corr")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_report_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard table in long form, from the saved tables of this input."""
    return dashboard_rows(report_tables(saved_tables(spark, data_dir)))


def saved_table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard reports, each row under its report's job name, from saved tables alone."""
    return report_rows(report_tables(saved_tables(spark, data_dir)))


def report_rows(rep: dict[str, DataFrame]) -> DataFrame:
    """The dashboard reports in one table, each row under its report's job name."""
    genes = _ranked(rep["top_genes"], [F.desc("Hits"), F.asc("Gene")]).select("position", F.col("Gene").alias("name"), F.col("Hits").alias("hits"))
    kos = _ranked(rep["top_kos"], R.ko_order()).select("position", F.col("ko").alias("name"), to_count("total_hits").alias("hits"))
    pairs = lambda name: _ranked(rep[name], R.pair_order()).select(
        "position", F.col("ko").alias("name"), to_count("total_hits").alias("hits"), F.col("ko_desc").alias("description"),
        F.col("path").alias("pathway"), "path_desc",
    )
    corr = _ranked(rep["ko_correlation"], [F.asc("col_a"), F.asc("col_b")]).select("position", F.col("col_a").alias("name"), "col_b", "corr")
    named = {
        "top_genes": genes,
        "top_kos": kos,
        "top_pathways": pairs("top_pathways").drop("name", "description"),
        "ko_pathways": pairs("ko_pathways"),
        "keyword_ko_pathways": pairs("keyword_ko_pathways"),
        "ko_correlation": corr,
    }
    parts = [df.withColumn("report", F.lit(name)) for name, df in named.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(
        "report", F.col("position").cast("bigint"), "name", "hits", "description", "pathway", "path_desc", "col_b", "corr"
    )


def reports_from_lines(lines: DataFrame, lists: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write the parse files, the seven tables and the reports of aligner lines; return the saved reports.

    ``lists`` are the loaded annotation lists. The lines are parsed once.
    """
    spark = lines.sparkSession
    parsed = parsed_lines(lines)
    write_parse_files(parsed, out_dir)
    ensure_database(spark, database_location(spark))
    hits = parsed.filter(F.col("n_tok") >= COMPLETE_FIELDS).select(*LINE_KEY, *typed_hit_columns())
    rep = report_tables(write_tables(hits, lists))
    return {name: save_table(df, f"report_{name}") for name, df in rep.items()}


def read_lists(spark: SparkSession, gene_desc: str, gene_ko: str, ko_desc: str, ko_paths: str) -> dict[str, DataFrame]:
    """The four annotation lists from tab-separated text, each a file or a folder of files."""
    return {
        "hsa_description": read_gene_descriptions(spark, gene_desc),
        "hsa_ko": read_gene_ko_list(spark, gene_ko),
        "ko_description": read_ko_descriptions(spark, ko_desc),
        "KOmap": read_ko_pathways(spark, ko_paths),
    }


def text_files_to_reports(spark: SparkSession, alignments: str, lists: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Whole run from aligner text files and annotation lists: parse files, seven tables, reports."""
    return report_rows(reports_from_lines(read_alignment_text(spark, alignments), lists, out_dir))


def fasta_files_to_ko_hits(
    spark: SparkSession, genes: str, reads: str, lists: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """Whole run from FASTA files: align reads to genes, write text, tables and reports; return hits per KO."""
    lines = written_alignments(read_fasta(spark, genes), read_fasta(spark, reads), out_dir)
    reports_from_lines(lines, lists, out_dir)
    return spark.table(f"{DEFAULT_DATABASE}.ko_hits")


def alignment_text_to_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole run from ready aligner output: files, tables, reports."""
    out_dir = out_dir or new_run_dir(spark, "run_text")
    return dashboard_rows(reports_from_lines(hit_lines(spark, data_dir), annotation_lists(spark, data_dir), out_dir))


def _evalue_text(e: F.Column) -> F.Column:
    return F.when(e < 1e-180, F.lit("0.0")).when(e < 1.0, F.format_string("%.0e", e)).otherwise(F.format_string("%.1f", e))


def _bits_text(b: F.Column) -> F.Column:
    return F.when(b >= 100, F.round(b).cast("bigint").cast("string")).otherwise(F.format_string("%.1f", b))


def alignment_lines(alignments: DataFrame, prefix: str = "similarity_join") -> DataFrame:
    """Alignments as aligner tabular text lines (file, line_no, aligned_at, line).

    Like a distributed aligner, every task writes its own chunk: file is
    ``prefix/chunk_NNNNN.tab`` for the task's partition and line_no counts lines
    within it. Numbers come from the monotonically increasing id (partition id in
    the upper 31 bits, record number in the lower 33) after a checkpoint, so they
    are stable and need no global sort.
    """
    tagged = cut_lineage(alignments.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    line = F.concat_ws(
        "\t", "cds", "subject", F.format_string("%.2f", "identity"), "length", "mismatches", "gap_opens",
        "q_start", "q_end", "s_start", "s_end", _evalue_text(F.col("evalue")), _bits_text(F.col("bit_score")),
    )
    return tagged.select(
        F.format_string(f"{prefix}/chunk_%05d.tab", part.cast("int")).alias("file"),
        (F.col("_mid") - F.shiftleft(part, 33) + 1).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("aligned_at"),
        line.alias("line"),
    )


def written_alignments(genes: DataFrame, reads: DataFrame, out_dir: str) -> DataFrame:
    """Align reads to genes and write the alignments as aligner text under ``out_dir``; returns the lines."""
    spark = genes.sparkSession
    path = f"{out_dir}/alignment_lines"
    alignment_lines(similarity_join(genes, reads)).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    # One text chunk per stored partition, lines in order within each chunk.
    stored.sortWithinPartitions("file", "line_no").select("line").write.mode("overwrite").text(f"{out_dir}/alignments.tab")
    return stored


def align_reads_to_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole run from sequences: align reads to genes, write the aligner text, then as from text."""
    out_dir = out_dir or new_run_dir(spark, "run_sequences")
    lines = written_alignments(gene_sequences(spark, data_dir), read_sequences(spark, data_dir), out_dir)
    return dashboard_rows(reports_from_lines(lines, annotation_lists(spark, data_dir), out_dir))
