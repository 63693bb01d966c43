"""Repairs conversations so that user and assistant take turns, with the cheapest edits.

A good conversation may start with a system turn, and then user and assistant alternate,
the user first and the assistant last. Each turn is kept, given another role or deleted,
and empty turns may be inserted. Blank and repeated turns must go.

A conversation's turns reach one task in order. As each arrives, the costs of all ways to
go on are updated: one for every role that the repaired conversation can end with. Few
combinations of these costs exist, so a turn's update is looked up and takes two bytes,
which later lead back through the best edits. A giant conversation moves its turns and
these back-pointers to a file in Spark's scratch folder, as a large sort does.
"""

from __future__ import annotations

import os
import pickle
from array import array
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitroll.llm.shared import arrow_types

WHITE_SPACE = " \t\n\v\f\r"
ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: What a repaired conversation can end with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted turn or one with a new role gets after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Empty turns that each of them needs to be complete.
MISSING = ("", "II", "I", "")
#: What it costs at most to go on from one of them (first) as from another (second).
DETOUR = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))

#: Faults of a turn, of which the first counts.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Characters of one conversation that stay in memory.
HELD_CHARACTERS = 16_000_000
#: Turns or conversations that are handed on together.
TOGETHER = 2_000


def _edits(end: int, initial: int | None, fault: int) -> Iterator[tuple[int, int, str]]:
    """(new end, cost, letters) of the ways to treat a turn, with up to two turns inserted before it."""
    for inserted in range(3):
        cost, before = INSERT_COST * inserted, "I" * inserted
        yield end, cost + DELETE_COST, before + "D"
        if fault not in (BLANK, DUPLICATE):
            kept = cost + TRUNCATED_COST * (fault == TRUNCATED)
            yield NEXT[end], kept + ROLE_COST, before + "R"
            if initial == NEXT[end] or (initial == SYSTEM and end == NOTHING):
                yield initial, kept, before + "K"
        end = NEXT[end]


class Steps:
    """The updates of the best edits so far by one turn, each computed when it is first met.

    A state is a tuple of (end, cost above the cheapest), in the alphabetical order of the
    edits that lead there. All have a letter other than I for each turn so far, and end with
    one, so none is the start of another and their order stays when the same is added.
    """

    def __init__(self):
        self.states = [((NOTHING, 0),)]
        self.numbers = {self.states[0]: 0}
        self.known: dict[tuple, int] = {}
        #: For each step the new state, what its cheapest edits cost more, and for each end the end before and the letters.
        self.steps: list[tuple[int, int, dict[int, tuple[int, str]]]] = []

    def find(self, state: int, initial: int | None, fault: int) -> int:
        met = (state, initial, fault)
        if met not in self.known:
            self.known[met] = len(self.steps)
            self.steps.append(self._step(*met))
        return self.known[met]

    def _step(self, state: int, initial: int | None, fault: int) -> tuple[int, int, dict]:
        best: dict[int, tuple[int, int, str, int]] = {}
        for rank, (end, cost) in enumerate(self.states[state]):
            for new, more, letters in _edits(end, initial, fault):
                way = (cost + more, rank, letters, end)
                best[new] = min(best.get(new, way), way)
        # An end that another one can replace at a lower cost leads nowhere.
        useful = {e: w for e, w in best.items() if all(w[0] <= o[0] + DETOUR[other][e] for other, o in best.items())}
        least = min(w[0] for w in useful.values())
        after = tuple((e, w[0] - least) for e, w in sorted(useful.items(), key=lambda x: x[1][1:3]))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, least, {e: (w[3], w[2]) for e, w in useful.items()}


class Conversation:
    """The turns of a conversation with their back-pointers, in memory or, if they are many, in a file."""

    def __init__(self, steps: Steps):
        self.steps, self.state, self.cost = steps, 0, 0
        self.turns: list[tuple[str, str]] = []
        self.back, self.characters = array("H"), 0
        self.file, self.blocks = None, []

    def add(self, role: str, text: str, fault: int) -> None:
        step = self.steps.find(self.state, INITIALS.get(role[:1]), fault)
        self.state, more, _ = self.steps.steps[step]
        self.cost += more
        self.back.append(step)
        # A turn that must go is not needed again.
        self.turns.append((role, text) if fault not in (BLANK, DUPLICATE) else ("", ""))
        self.characters += len(text) + 100
        if self.characters > HELD_CHARACTERS:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        starts = []
        for part in (self.back, self.turns):
            starts.append(self.file.tell())
            pickle.dump(part, self.file, pickle.HIGHEST_PROTOCOL)
        self.blocks.append(starts)
        self.turns, self.back, self.characters = [], array("H"), 0

    def _read(self, part: int) -> Iterator:
        """The back-pointers (0) from the last block to the first, or the turns (1) from the first to the last."""
        if part == 0:
            yield self.back
        for starts in self.blocks if part else reversed(self.blocks):
            here = self.file.tell()
            self.file.seek(starts[part])
            yield pickle.load(self.file)
            self.file.seek(here)
        if part:
            yield self.turns

    def audit(self) -> tuple[int, str]:
        """The least cost and its edits as letters; of equally cheap edits the first by alphabet."""
        cost, _, end = min((c + INSERT_COST * len(MISSING[e]), rank, e) for rank, (e, c) in enumerate(self.steps.states[self.state]))
        parts = [MISSING[end]]
        for back in self._read(0):
            letters = []
            for step in reversed(back):
                end, way = self.steps.steps[step][2][end]
                letters.append(way)
            parts.append("".join(reversed(letters)))
        return self.cost + cost, "".join(reversed(parts))

    def repaired(self, audit: str) -> Iterator[tuple[str, str]]:
        """(role, text) of the turns after the edits ``audit``."""
        turns, end = (turn for block in self._read(1) for turn in block), NOTHING
        for letter in audit:
            role, text = next(turns) if letter != "I" else ("", "")
            if letter != "D":
                end = INITIALS[role[0]] if letter == "K" else NEXT[end]
                yield (role if letter == "K" else ROLE_NAMES[end]), text


def _prepared(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, turn, role, text, fault), each conversation in one partition and in order."""
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    ).repartition("key")
    nth = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(bare == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    )
    return rows.withColumn("nth", nth).select("key", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("key", "turn", "role", "text")


def _batches(rows: Iterable[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, TOGETHER)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), types)], names=names)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def _streamed(turns: DataFrame, columns: tuple[str, str, str, str], result: str, read: Callable[[object, Iterator[tuple], Steps], Iterable[tuple]]) -> DataFrame:
    """Apply ``read`` to one conversation after another; its rows have the key and the columns ``result``."""
    key = columns[0]
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType)] + T.StructType.fromDDL(result).fields)
    types, names = arrow_types(schema), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Steps()
        return _batches((row for k, rows in _conversations(batches) for row in read(k, rows, steps)), types, names)

    return _prepared(turns, *columns).mapInArrow(run, schema)


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, position, role, text): the turns of the repaired conversations, numbered from 1.

    Turns are taken in the order of ``turn``, those without a number first and ties by role
    and text. A null text is empty, and a null role is none of the known ones. A turn that
    repeats an earlier one of its conversation is deleted. Rows without a key are one
    conversation. A conversation of which nothing can be kept has no rows.
    """

    def read(k: object, rows: Iterator[tuple], steps: Steps) -> Iterator[tuple]:
        held = Conversation(steps)
        for _, _, role_, text_, fault in rows:
            held.add(role_, text_, fault)
        for position, turn_ in enumerate(held.repaired(held.audit()[1]), 1):
            yield k, position, *turn_

    return _streamed(turns, (key, turn, role, text), "position long, role string, text string", read)


def audit(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation with its faults, its cheapest repair and a digest of the result.

    ``gaps`` are missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns with
    these faults, and ``illegal`` turns that may not follow the one before. ``audit`` has a
    letter for each edit: K keeps a turn, R gives it another role, D deletes it and I
    inserts one. ``repaired_sha256`` is that of the turns that ``repair`` returns, as lines
    of role, colon and text. Order and nulls are treated as there.
    """

    def read(k: object, rows: Iterator[tuple], steps: Steps) -> Iterator[tuple]:
        held, faults, illegal = Conversation(steps), [0] * 4, 0
        first = last = before = None
        numbers = 0
        for _, turn_, role_, text_, fault in rows:
            held.add(role_, text_, fault)
            faults[fault] += 1
            illegal += before is not None and before + role_[:1] not in ("su", "ua", "au")
            before = role_[:1]
            if turn_ is not None and turn_ != last:
                first, last, numbers = turn_ if first is None else first, turn_, numbers + 1
        cost, letters = held.audit()
        digest, gap = sha256(), b""
        for role_, text_ in held.repaired(letters):
            digest.update(gap + f"{role_}:{text_}".encode("utf-8", "surrogatepass"))
            gap = b"\n"
        gaps = last - first + 1 - numbers if numbers else 0
        yield k, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, letters, digest.hexdigest()

    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _streamed(turns, (key, turn, role, text), result, read)
