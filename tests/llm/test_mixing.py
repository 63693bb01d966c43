"""Mixing sources: targets against a plain loop, and taken words against targets."""

from __future__ import annotations

import random

import pytest

from hitroll.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def _targets(sizes, weights, share, most):
    """Deals the words out by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        rest = [n for n in names if n not in full]
        target = full | {n: left * weight[n] / sum(weight[r] for r in rest) for n in rest}
        above = {n: most * sizes[n] for n in rest if target[n] > most * sizes[n]}
        if not above:
            return target
        full |= above


def _mix(spark, rows, **options):
    return mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), **options).collect()


@pytest.mark.parametrize("share, most", [(1.5, 2), (0.3, 1), (2.6, 3)])
def test_sources_meet_their_targets(spark, share, most):
    rng = random.Random(5)
    of = lambda: rng.choice(["hot"] * 6 + ["b", "Z", "é", "", None])
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 7, 40])), of()) for i in range(600)] + [(600, "x " * 9000, "b"), (601, None, "only null")]
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    source = {r[0]: r[2] for r in rows}
    sizes = dict.fromkeys(source.values(), 0)
    for i, n in size.items():
        sizes[source[i]] += n
    want = _targets(sizes, mixing.WEIGHTS, share, most)
    got = _mix(spark, rows, share=share, most_copies=most)
    assert sorted(r.doc_id for r in got) == list(range(602))
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= most * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = _mix(spark, rows[::-1], share=share, most_copies=most)
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    rows = [(i, "a b c", "s") for i in range(400)]
    small, large = ({r.doc_id for r in _mix(spark, rows, share=share) if r.taken == 3} for share in (0.2, 0.5))
    assert len(small) == 80 and len(large) == 200 and small < large


def test_repeated_rows_no_words_and_no_rows(spark):
    rows = [(1, "one two", "s")] * 3 + [(None, "three", "s"), (None, "four five", None)]
    got = _mix(spark, rows)
    assert len(got) == 5 and len({r.taken for r in got if r.doc_id == 1}) == 1
    assert [r.taken for r in _mix(spark, [(1, " \n", "s"), (2, None, None)])] == [0, 0]
    assert _mix(spark, []) == []


def test_a_clashing_column_name_does_no_harm(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5, 6)], f"{SCHEMA}, size int, place int")
    assert mixing.mix_sources(docs).collect()[0][:2] == (1, 2)


def test_the_plan_has_no_python(spark):
    plan = mixing.mix_sources(spark.createDataFrame([(1, "a", "s")], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
