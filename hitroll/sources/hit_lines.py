"""Parsing aligner tabular output.

A data line carries 12 whitespace-separated fields: query (gene id), subject (read
id), % identity, alignment length, mismatches, gap opens, query start, query end,
subject start, subject end, E-value and bit score. Comment lines start with '#'.

Every job works on *distinct* lines: the same (file, line_no) may be delivered more
than once, always as an exact copy. Jobs therefore filter and project first and
de-duplicate last, so the de-duplicating shuffle carries only the narrow columns a
job needs and map-side partial aggregation drops most copies before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitroll.functions.text import (
    CDS_WIDTH,
    EVALUE_WIDTH,
    SUBJECT_WIDTH,
    fit_width,
    is_comment,
    to_identity,
    to_score,
    token,
    tokens,
)

LINE_KEY = ["file", "line_no"]
COMPLETE_FIELDS = 12


def with_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``toks`` (token array), ``n_tok`` and ``comment`` (first character is '#')."""
    return (
        lines.withColumn("toks", tokens(line_col))
        .withColumn("n_tok", F.size("toks"))
        .withColumn("comment", is_comment(line_col))
    )


def is_complete(toks_df: DataFrame) -> Column:
    return (~F.col("comment")) & (F.col("n_tok") >= COMPLETE_FIELDS)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file, line_no).

    A repeated (file, line_no) is always an exact copy, and every projected column
    is a function of the line, so removing duplicate *rows* equals keeping one row
    per key. ``distinct`` plans as a hash aggregation with all columns as keys (no
    aggregate buffer), which de-duplicates on the map side before the shuffle;
    ``dropDuplicates`` on the key would need a ``first`` over strings and fall
    back to a sort-based aggregation.
    """
    return df.distinct()


def complete_tokens(lines: DataFrame) -> DataFrame:
    """Non-comment lines with 12 or more tokens, still with their tokens (not de-duplicated)."""
    t = with_tokens(lines)
    return t.filter(is_complete(t))


def data_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are neither comments nor blank: (file, line_no, toks, n_tok).

    ``toks`` holds the first twelve tokens, from which every output of a run can be made.
    """
    t = with_tokens(lines).filter(~F.col("comment") & (F.col("n_tok") > 0))
    return distinct_lines(t.select(*LINE_KEY, F.slice("toks", 1, COMPLETE_FIELDS).alias("toks"), "n_tok"))


def typed_hit_columns() -> list[Column]:
    """The five typed hit fields from a ``toks`` column, cut and coerced as loaded."""
    return [
        fit_width(token("toks", 1), CDS_WIDTH).alias("cds"),
        fit_width(token("toks", 2), SUBJECT_WIDTH).alias("subject"),
        to_identity(token("toks", 3)).alias("identity"),
        fit_width(token("toks", 11), EVALUE_WIDTH).alias("evalue"),
        to_score(token("toks", 12)).alias("score"),
    ]


def load_blast_hits(lines: DataFrame, keep_time: bool = False) -> DataFrame:
    """The typed hits table: one row per distinct complete line.

    Columns: file, line_no, [aligned_at,] cds, subject, identity, evalue, score.
    """
    extra = [F.col("aligned_at")] if keep_time else []
    return distinct_lines(
        complete_tokens(lines).select(*LINE_KEY, *extra, *typed_hit_columns())
    )


def load_hit_genes(lines: DataFrame) -> DataFrame:
    """(file, line_no, cds) of every distinct complete line, without the fields that a count doesn't use."""
    return distinct_lines(complete_tokens(lines).select(*LINE_KEY, typed_hit_columns()[0]))


def verbatim_hit_columns() -> list[Column]:
    """The five hit fields from a ``toks`` column as they were written."""
    places = {"cds": 1, "subject": 2, "identity": 3, "evalue": 11, "score": 12}
    return [token("toks", n).alias(name) for name, n in places.items()]


def hits_tsv_rows(lines: DataFrame) -> DataFrame:
    """Verbatim tokens 1, 2, 3, 11, 12 of each distinct complete line, as text."""
    return distinct_lines(complete_tokens(lines).select(*LINE_KEY, *verbatim_hit_columns()))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that count toward the raw count file: not comments, not blank.

    Columns: file, line_no, first (first token, whole), n_tok.
    """
    t = with_tokens(lines)
    return distinct_lines(
        t.filter(~F.col("comment") & (F.col("n_tok") > 0)).select(
            *LINE_KEY, token("toks", 1).alias("first"), "n_tok"
        )
    )
