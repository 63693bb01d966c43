"""Column-level building blocks: tokenising, width fitting, numeric coercion, matching."""

from hitroll.functions.text import (
    TOKEN_PATTERN,
    clean_sequence,
    fit_width,
    is_comment,
    matches_keyword,
    reverse_complement,
    strip_cr,
    to_count,
    to_evalue,
    to_identity,
    to_score,
    token,
    tokens,
)

__all__ = [
    "TOKEN_PATTERN",
    "clean_sequence",
    "fit_width",
    "is_comment",
    "matches_keyword",
    "reverse_complement",
    "strip_cr",
    "to_count",
    "to_evalue",
    "to_identity",
    "to_score",
    "token",
    "tokens",
]
