"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from hitroll.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\v\f\r"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(rows, faults):
    """(cost, edits, repaired turns) by trying edits in order of cost and then alphabet."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, letters, at, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, letters, turns
        # Only what can still become a good conversation is followed; of equal ends the first met is the best.
        if not re.fullmatch("s?(ua)*u?", initials) or (at, initials[-1:], letters) in done:
            continue
        done.add((at, initials[-1:], letters))
        for role in ("user", "assistant"):
            if not letters.endswith("II"):
                heapq.heappush(queue, (cost + 3, letters + "I", at, turns + ((role, ""),)))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, turns))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + more, letters + "K", at + 1, turns + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, letters + "R", at + 1, turns + ((new, text),)))


def _want(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = _faults(rows)
    cost, letters, turns = _cheapest(rows, faults)
    numbers = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    ), list(turns)


def _random_conversations(n, seed):
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "system", "tool", "", None]
    texts = ["One.", "Two!", "Three?  \n", "cut", "cut off ", "", " \t", None, "é.", "日本"]
    return {
        c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for c in range(n)
    }


def test_repairs_are_the_cheapest(spark):
    talks = _random_conversations(400, 1)
    df = spark.createDataFrame([(c, *row) for c, rows in talks.items() for row in rows], SCHEMA).repartition(3)
    audits = {r.conv_id: tuple(r)[1:] for r in conversations.audit(df).collect()}
    repaired = {c: [] for c in talks}
    for r in sorted(conversations.repair(df).collect(), key=lambda r: r.position):
        repaired[r.conv_id].append((r.role, r.text))
    for c, rows in talks.items():
        want, turns = _want(rows)
        assert audits[c] == want, rows
        assert repaired[c] == turns


def test_long_conversations_give_the_same_from_a_file(monkeypatch):
    rng = random.Random(2)
    turns = [(rng.choice(["user", "assistant", "tool"]), f"{i}.", rng.choice([0, 0, 1, 3])) for i in range(3000)]

    def run():
        held = conversations.Conversation(conversations.Steps())
        for turn in turns:
            held.add(*turn)
        cost, letters = held.audit()
        return cost, letters, list(held.repaired(letters)), len(held.blocks)

    *in_memory, none = run()
    monkeypatch.setattr(conversations, "HELD_CHARACTERS", 10_000)
    *from_file, blocks = run()
    assert none == 0 and blocks > 20 and from_file == in_memory


def test_updates_are_few():
    steps, rng = conversations.Steps(), random.Random(3)
    state = 0
    for _ in range(100_000):
        state = steps.steps[steps.find(state, rng.choice([None, 1, 2, 3]), rng.randrange(4))][0]
    assert len(steps.steps) < 2_000


def test_no_turns_and_missing_keys(spark):
    assert conversations.audit(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, 1, "user", "Hello."), (None, 2, "assistant", "Good day."), (7, None, None, None)]
    got = {r.conv_id: r for r in conversations.audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[None].audit, got[None].cost) == ("KK", 0)
    assert (got[7].audit, got[7].blank, got[7].repaired_sha256) == ("D", 1, sha256().hexdigest())


def test_clashing_columns(spark):
    df = spark.createDataFrame([(1, 1, "user", "Hello.", 2, 3)], f"{SCHEMA}, fault int, key int")
    assert conversations.audit(df).collect()[0].audit == "KI"
