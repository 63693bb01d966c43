"""Scalar column expressions shared by every job.

All of these are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and run on the executors; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not whitespace. "(?U)" makes \s
# match every Unicode White_Space character (no-break space, ideographic space,
# line and paragraph separators, ...); the four information separators
# U+001C-U+001F are added because line splitters treat them as whitespace too.
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]"

# Column widths of the typed tables (characters).
CDS_WIDTH = 15
SUBJECT_WIDTH = 50
EVALUE_WIDTH = 10
KO_WIDTH = 11
PATH_WIDTH = 25
PATH_KO_WIDTH = 25
DESCRIPTION_WIDTH = 150

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Split a text line on whitespace runs; no empty tokens, leading tabs ignored."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def token(toks: Column | str, n: int) -> Column:
    """1-based token access that yields NULL (never an error) past the end."""
    return F.get(_col(toks), n - 1)


def is_comment(line: Column | str) -> Column:
    """A comment line has '#' as its very first character; an indented '#' is data."""
    return _col(line).startswith("#")


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF text in a last field."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def fit_width(c: Column | str, width: int) -> Column:
    """Cut text to its first ``width`` characters, like a VARCHAR(width) load."""
    return F.substring(_col(c), 1, width)


def _as_decimal(c: Column) -> Column:
    # 38 digits with 18 after the point: integer part up to 20 digits, which is
    # wider than any accepted value, and enough scale that rounding happens once.
    return c.try_cast("decimal(38,18)")


def to_identity(c: Column | str) -> Column:
    """Percent identity text to a double rounded half-up to two places.

    NULL when the text is not a number or its rounded magnitude is 1000 or more
    (it would not fit DOUBLE(5,2)).
    """
    d = F.round(_as_decimal(_col(c)), 2)
    return F.when(F.abs(d) < 1000, d.cast("double"))


def to_score(c: Column | str) -> Column:
    """Bit-score text to an int, rounded half away from zero (52.5 -> 53).

    NULL when the text is not a number or the rounded value leaves the 32-bit range.
    """
    r = F.round(_as_decimal(_col(c)), 0)
    return F.when((r >= INT_MIN) & (r <= INT_MAX), r.cast("int"))


def to_evalue(c: Column | str) -> Column:
    """E-value text read as a double ('0.0' is 0, '6e-47' is 6e-47); NULL if unreadable."""
    return _col(c).try_cast("double")


def to_count(c: Column | str) -> Column:
    """A hit count as a whole number; NULL or unreadable becomes 0, fractions truncate."""
    return F.coalesce(_col(c).try_cast("double").try_cast("long"), F.lit(0).cast("long"))


def matches_keyword(c: Column | str, keyword: str) -> Column:
    """Substring test ignoring case and accents ('TUMÓR' contains 'tumor').

    Uses the ICU collation UNICODE_CI_AI, which compares letters after case folding
    and removing diacritics. A NULL description never matches.
    """
    return F.coalesce(
        F.contains(F.collate(_col(c), "UNICODE_CI_AI"), F.lit(keyword)), F.lit(False)
    )


_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def clean_sequence(c: Column | str) -> Column:
    """Drop every whitespace character and upper-case ASCII letters only.

    Other characters (N, IUPAC codes, punctuation) are kept as they are.
    """
    return F.translate(F.regexp_replace(_col(c), WHITESPACE_PATTERN, ""), _LOWER, _UPPER)


def reverse_complement(c: Column | str) -> Column:
    """Reverse complement of an upper-case sequence: A<->T, C<->G, others kept."""
    return F.reverse(F.translate(_col(c), "ACGT", "TGCA"))


#: Amino acids of the standard genetic code, by codon in the order TTT, TTC, TTA, TTG, TCT, ..., GGG; * ends a protein.
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def is_base(c: Column | str) -> Column:
    """Whether a letter is A, C, G or T."""
    return _col(c).isin("A", "C", "G", "T")


def amino_acid(codon: Column | str) -> Column:
    """The amino acid of a codon in the standard genetic code; NULL unless it is three of A, C, G and T."""
    number = F.conv(F.translate(_col(codon), "TCAG", "0123"), 4, 10).cast("int")
    return F.when(_col(codon).rlike("^[ACGT]{3}$"), F.substring(F.lit(AMINO_ACIDS), number + 1, F.lit(1)))
