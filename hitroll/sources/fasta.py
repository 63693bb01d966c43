"""Sequence records: from stored tables or from FASTA text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.functions.text import TOKEN_PATTERN, clean_sequence

SEQUENCE_COLUMNS = ["id", "header", "seq", "length"]


def sequences(records: DataFrame, id_col: str) -> DataFrame:
    """(id, header, seq, length) with seq cleaned: whitespace dropped, ASCII upper-cased."""
    seq = clean_sequence("seq")
    return records.select(
        F.col(id_col).alias("id"),
        "header",
        seq.alias("seq"),
        F.length(seq).cast("int").alias("length"),
    )


def read_gene_fasta(cds_seqs: DataFrame) -> DataFrame:
    """Coding sequences, one clean upper-case sequence per gene."""
    return sequences(cds_seqs, "cds")


def read_read_fasta(read_seqs: DataFrame) -> DataFrame:
    """Sequencing reads, one clean upper-case sequence per read; empty reads kept."""
    return sequences(read_seqs, "read_id")


def read_fasta(spark: SparkSession, path: str) -> DataFrame:
    """Parse FASTA files into (id, header, seq, length).

    Records are split on "\\n>" by the text reader, so a file splits across tasks and
    no record is assembled on one machine. Only a file's first record keeps the '>' that
    starts it; any other '>' belongs to the header. The id is the header's first token.
    """
    raw = spark.read.text(path, lineSep="\n>").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value",
    )
    first = raw.filter("block = 0").groupBy("file").agg(F.min("nth").alias("nth")).withColumn("first", F.lit(True))
    rec = F.when(F.col("first"), F.regexp_replace("value", r"^>", "")).otherwise(F.col("value"))
    header = F.regexp_replace(F.regexp_extract("rec", r"^([^\n]*)", 1), r"\r\z", "")
    body = F.regexp_replace("rec", r"^[^\n]*\n?", "")
    return (
        raw.join(first, ["file", "nth"], "left").filter(F.length(F.trim("value")) > 0)
        .select(rec.alias("rec"))
        .select(header.alias("header"), body.alias("seq"))
        .select(
            F.regexp_extract("header", TOKEN_PATTERN, 0).alias("id"),
            "header",
            clean_sequence("seq").alias("seq"),
        )
        .withColumn("length", F.length("seq").cast("int"))
    )


def write_fasta(records: DataFrame, path: str, width: int | None = 60) -> None:
    """Write (header, seq) records as FASTA text, sequences wrapped at ``width`` or, without it, on one line."""
    seq = F.regexp_replace("seq", f"(.{{{width}}})(?!$)", "$1\n") if width else F.col("seq")
    records.select(F.concat(F.lit(">"), "header", F.lit("\n"), seq).alias("value")).write.mode(
        "overwrite"
    ).text(path)
