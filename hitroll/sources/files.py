"""Text files in and out: aligner output, the count file, the hit TSV, annotation TSVs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.functions.text import CDS_WIDTH, EVALUE_WIDTH, SUBJECT_WIDTH, fit_width, strip_cr, to_identity, to_score

def read_text_lines(spark: SparkSession, path: str, as_one: bool = False) -> DataFrame:
    """Read text files as (file, line_no, line) with exact 1-based line numbers.

    Files in folders called ``file=<name>`` carry that name; all others their path.
    With ``as_one`` the files under ``path`` follow each other in name order and are
    numbered as one. Only a newline ends a line, so a carriage return stays.

    Each split is read in order by one task. A line's number is the count of lines
    in earlier splits of the same file plus its index within its split. The ids
    are a function of the split plan and the position in the split, so the scan
    that counts lines per split and the scan that numbers them agree (a retried
    task re-reads the same split) and the text is not copied. The per-split count
    table has one row per split, so it stays small whatever the data size.
    """
    text = spark.read.text(path, lineSep="\n")
    if "file" in text.columns:
        # A declared type keeps names such as 007 as they are.
        text = spark.read.schema("value string, file string").text(path, lineSep="\n")
    part = F.col("_metadata.file_path")
    name = F.lit(path) if as_one else F.col("file") if "file" in text.columns else part
    tagged = text.select(
        name.alias("file"),
        part.alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    splits = tagged.groupBy("file", "part", "block").agg(F.count("*").alias("n"), F.min("mid").alias("first_mid"))
    w = Window.partitionBy("file").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("file", "n")
    return tagged.join(offsets, ["part", "block"]).select(
        "file",
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_alignment_text(spark: SparkSession, path: str) -> DataFrame:
    """Aligner text output as hit lines (file, line_no, aligned_at=NULL, line).

    A trailing carriage return stays in the line; the tokenizer treats it as whitespace.
    """
    lines = read_text_lines(spark, path)
    return lines.select("file", "line_no", F.lit(None).cast("timestamp").alias("aligned_at"), "line")


def _fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the tab-separated parts of each line that isn't blank."""
    return lines.filter(~F.col("line").isin("", "\r")).withColumn("fields", F.split("line", "\t", -1))


def _unescaped(value: Column) -> Column:
    """Resolve backslash escapes: tab, newline, carriage return, and any other character for itself."""

    def plain(part: Column) -> Column:
        for letter, character in (("t", "\t"), ("n", "\n"), ("r", "\r"), ("", "")):
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    # What lies between escaped backslashes can't contain one.
    whole = F.array_join(F.transform(F.split(value, r"\\\\", -1), plain), "\\")
    return F.when(F.contains(value, F.lit("\\")), whole).otherwise(value)


def read_tsv(spark: SparkSession, path: str, names: list[str], keep_arity: bool = False) -> DataFrame:
    """Headerless tab-separated text with load semantics, as (line_no, *names).

    No quoting: a quote is a literal character. ``\\N`` is NULL, other backslash
    escapes are resolved, an empty field stays empty, missing fields are NULL, extra
    fields are dropped, blank lines are skipped and a trailing carriage return stays
    for the loads to strip. Several files under ``path`` make one list in name order.
    With ``keep_arity`` the number of fields on the line is kept as ``_arity``, so a
    load can tell an absent field (column default) from an explicit NULL.
    """
    cols = []
    for i, name in enumerate(names):
        v = F.get("fields", F.lit(i))
        cols.append(F.when(~v.isin(r"\N", "\\N\r"), _unescaped(v)).alias(name))
    if keep_arity:
        cols.append(F.size("fields").alias("_arity"))
    return _fields(read_text_lines(spark, path, as_one=True)).select("line_no", *cols)


def load_hits_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The typed hits table from five-field hit files (cds, subject, identity, evalue, score).

    Widths and numeric conversions are those of the aligner-line load; each file's
    name and line number stand in for the source line. Fields are taken as written.
    """
    field = lambda i: F.get("fields", F.lit(i))
    return _fields(read_text_lines(spark, path)).select(
        "file",
        "line_no",
        fit_width(field(0), CDS_WIDTH).alias("cds"),
        fit_width(field(1), SUBJECT_WIDTH).alias("subject"),
        to_identity(field(2)).alias("identity"),
        fit_width(field(3), EVALUE_WIDTH).alias("evalue"),
        to_score(strip_cr(field(4))).alias("score"),
    )


def write_count_file(counts: DataFrame, path: str) -> None:
    """Write 'hits cds' lines in rank order (part files in name order keep the order)."""
    (
        counts.orderBy("rank")
        .select(F.concat_ws(" ", F.col("hits").cast("string"), F.col("cds")).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_hits_tsv(rows: DataFrame, path: str) -> None:
    """Write the five verbatim fields, tab-separated, no header, in (file, line_no) order."""
    (
        rows.orderBy("file", "line_no")
        .select(F.concat_ws("\t", "cds", "subject", "identity", "evalue", "score").alias("value"))
        .write.mode("overwrite")
        .text(path)
    )
