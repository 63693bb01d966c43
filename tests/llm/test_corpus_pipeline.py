"""Each stage of the corpus pipeline, and the whole, on null, repeated and no rows. Texts and contact data are made up."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = " ".join(f"word{i}" for i in range(80))
ROWS = [
    (1, WORDS, "en", "a", 5), (2, f"{WORDS} more", "en", "a", 5), (3, None, None, None, None), (4, "", "en", "b", 0),
    (5, "Write to ann@example.org or 10.0.0.1 today", "en", "b", 1), (5, "Write to ann@example.org or 10.0.0.1 today", "en", "b", 1),
    (None, "A text that has no number of its own", None, "b", 1), (7, "...", "en", "b", 3),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_near_duplicates_keep_one_of_each_group(spark, docs, sf_small):
    got = Counter(r.doc_id for r in STAGES["near_duplicates"](spark, docs, sf_small).collect())
    assert got == Counter([1, 3, 5, None, 7])  # the textless rows 3 and 4 are one group


def test_personal_data_are_replaced_and_no_row_is_lost(spark, docs, sf_small):
    got = STAGES["personal_data"](spark, docs, sf_small)
    assert got.columns == docs.columns
    texts = [(r.doc_id, r.text, r.n_chars) for r in got.collect()]
    redacted = "Write to [EMAIL] or [IP] today"
    want = [(i, redacted if i == 5 else t, len(redacted) if i == 5 else None if t is None else len(t)) for i, t, *_ in ROWS]
    assert Counter(texts) == Counter(want)


def test_packing_holds_every_row(spark, docs, sf_small):
    pieces = STAGES["packing"](spark, docs, sf_small).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in ROWS}
    assert sum(len(r.ids) // 4 for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)


@pytest.mark.parametrize("name", STAGES)
def test_no_rows_stay_no_rows(spark, docs, sf_small, name):
    assert STAGES[name](spark, docs.limit(0), sf_small).count() == 0
