"""Finds documents that contain benchmark items, whole or in another order, by greedy string tiling.

Runs of ``MIN_MATCH`` shared words are the seeds that join documents with items. In
each pair the longest common run of words that overlaps no earlier one is marked
again and again (Wise, "String Similarity via Greedy String Tiling and Running
Karp-Rabin Matching", 1993), down to runs of ``MIN_MATCH`` words. An item is found
in a document if the marked runs cover at least ``COVERAGE`` of its words, in any
order and at any distance.

Documents are read where they are stored and never shuffled. The benchmark goes to
them in parts of bounded size, one after another, with one pass over the documents for
each part. Memory grows with a text and an item, not with the pairs of places at which they agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.llm.shared import arrow_types, blocks_of, written

MIN_MATCH = 5
COVERAGE = 0.8
#: Characters of benchmark text that every task holds at a time.
PART_CHARACTERS = 20_000_000
BLOCK_CHARACTERS = 1_000_000
#: Odd multiplier of the rolling hash.
FACTOR = 0x9E3779B97F4A7C15
WORD = re.compile(r"\w+")

Tile = tuple[int, int, int]


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _rolling(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of the ``length`` word numbers from each place in ``at``."""
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total = total * np.uint64(FACTOR) + ids[at + i].astype(np.uint64)
    return total


class _Words:
    """Word numbers whose unmarked runs can be compared by hash at any length."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray):
        self.ids, self.starts = ids, np.unique(starts)
        self.free = np.ones(len(ids), bool)
        powers = np.full(len(ids), FACTOR, np.uint64)
        powers[:1] = 1
        back = np.full(len(ids), pow(FACTOR, -1, 2**64), np.uint64)
        back[:1] = 1
        # Sums up to each place, from which the hash of any run follows, and what moves it to place 0.
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ids.astype(np.uint64) * np.cumprod(powers))))
        self.back = np.cumprod(back)

    def measure(self) -> None:
        """Note how many words from each start on are unmarked."""
        marked = np.where(self.free, len(self.free), np.arange(len(self.free)))
        self.room = np.minimum.accumulate(marked[::-1])[::-1][self.starts] - self.starts

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(starts, hashes) of the unmarked runs of ``length`` words."""
        at = self.starts[self.room >= length]
        return at, (self.sums[at + length] - self.sums[at]) * self.back[at]


def tiles(item: np.ndarray, doc: np.ndarray, seeds: tuple[np.ndarray, np.ndarray], min_match: int = MIN_MATCH) -> list[Tile]:
    """Non-overlapping common runs (place in item, place in doc, length), longest first, then by place.

    ``seeds`` are the places in item and in doc where a run of ``min_match`` words begins that
    the other has too. Places are never paired: memory grows with both texts, also if they repeat
    one phrase. The greatest length at which the two have a hash in common is found by halving.
    """
    a_side, b_side = _Words(item, seeds[0]), _Words(doc, seeds[1])
    out, most = [], len(item)
    while most >= min_match:
        a_side.measure(), b_side.measure()
        low, high = min_match - 1, min(most, a_side.room.max(initial=0), b_side.room.max(initial=0))
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(a_side.runs(middle)[1], b_side.runs(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < min_match:
            break
        out.extend(_marked(a_side, b_side, low))
        most = low - 1
    return out


def _marked(a_side: _Words, b_side: _Words, n: int) -> Iterator[Tile]:
    """Mark the common runs of ``n`` words, the greatest length there is, in the order of their places."""
    (a_at, a_hash), (b_at, b_hash) = a_side.runs(n), b_side.runs(n)
    order = np.argsort(b_hash, kind="stable")
    b_at, b_hash = b_at[order], b_hash[order]
    fits = np.zeros(len(b_side.ids), bool)
    fits[b_at] = True
    low, high = np.searchsorted(b_hash, a_hash, "left"), np.searchsorted(b_hash, a_hash, "right")
    end = 0
    for a, x, y in zip(a_at.tolist(), low.tolist(), high.tolist()):
        if a < end or x == y:
            continue
        places = b_at[x:y]
        b = next((int(b) for b in places[fits[places]] if np.array_equal(a_side.ids[a : a + n], b_side.ids[b : b + n])), None)
        if b is not None:
            a_side.free[a : a + n] = b_side.free[b : b + n] = False
            fits[max(0, b - n + 1) : b + n] = False
            end = a + n
            yield a, b, n


class _Items:
    """Part of a benchmark, ready to be looked up by runs of words."""

    def __init__(self, items: list[tuple], min_match: int):
        self.keys = [k for k, _ in items]
        texts = [words_of(t) for _, t in items]
        self.numbers = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        self.words = [np.array([self.numbers[w] for w in t], np.int64) for t in texts]
        places = [np.arange(max(0, len(w) - min_match + 1)) for w in self.words]
        hashes = np.concatenate([_rolling(w, p, min_match) for w, p in zip(self.words, places)] or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(p) for p in places])[order]
        self.place = np.concatenate(places or [np.zeros(0, np.int64)])[order]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.min_match = min_match

    def of_item(self, item: int) -> np.ndarray:
        """Hashes of an item's runs."""
        words = self.words[item]
        return _rolling(words, np.arange(len(words) - self.min_match + 1), self.min_match)

    def candidates(self, hashes: np.ndarray, coverage: float) -> Iterator[tuple[int, np.ndarray]]:
        """(item, places in it) of the items of which runs with these distinct hashes reach enough words."""
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        times = high - low
        seed = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        items, which, count = np.unique(self.item[seed], return_inverse=True, return_counts=True)
        # A run reaches min_match words at most.
        enough = count * self.min_match >= coverage * self.sizes[items]
        seed, which = seed[enough[which]], which[enough[which]]
        seed = seed[np.argsort(which, kind="stable")]
        for item, places in zip(items[enough].tolist(), np.split(self.place[seed], np.cumsum(count[enough])[:-1])):
            reached = np.zeros(self.sizes[item], bool)
            for k in range(self.min_match):
                reached[places + k] = True
            if reached.sum() >= coverage * self.sizes[item]:
                yield item, places


def _found(block: list[str | None], known: _Items, min_match: int, coverage: float) -> Iterator[tuple]:
    """(text's number, item's number, part covered, tiles) of every item found in a text of the block."""
    # A word outside the benchmark has number 0, and so has the end of each text.
    listed = [words_of(t) for t in block]
    ids = np.fromiter((n for t in listed for n in (*map(known.numbers.get, t, repeat(0)), 0)), np.int64)
    ends = np.cumsum([len(t) + 1 for t in listed])
    shared = ids > 0
    starts = max(0, len(ids) - min_match + 1)
    run = shared[:starts].copy()
    for i in range(1, min_match):
        run &= shared[i : starts + i]
    at = np.flatnonzero(run)
    hashes = _rolling(ids, at, min_match)
    shared = np.isin(hashes, known.hashes)
    at, hashes = at[shared], hashes[shared]
    text = np.searchsorted(ends, at, "right")
    cuts = np.flatnonzero(np.diff(text, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(text)]):
        first, end = ends[text[a]] - len(listed[text[a]]) - 1, ends[text[a]] - 1
        for item, places in known.candidates(np.unique(hashes[a:b]), coverage):
            own = at[a:b][np.isin(hashes[a:b], known.of_item(item))] - first
            marked = tiles(known.words[item], ids[first:end], (places, own), min_match)
            covered = sum(n for _, _, n in marked) / len(known.words[item])
            if covered >= coverage:
                yield int(text[a]), item, covered, marked


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_match: int = MIN_MATCH,
    coverage: float = COVERAGE,
) -> DataFrame:
    """(key, item key, covered, tiles) for every document and every item found in it.

    Words are runs of letters, digits and underscores in lower case. Null or empty
    texts hold nothing. An item of fewer than ``min_match`` words is never found, as
    so short a run means little. Repeated documents and items each get their rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    types = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"key {types[0]}, item {types[1]}, covered double, tiles array<struct<item_start:int,doc_start:int,words:int>>"
    item_type = arrow_types(benchmark.select(item_key).schema)[0]
    tile = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])

    def search(part: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_in_batch(batch.column(1), part.value, min_match, coverage))
                if found:
                    where, item, covered, marked = zip(*found)
                    runs = [[dict(zip(("item_start", "doc_start", "words"), t)) for t in m] for m in marked]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(where)), pa.array([part.value.keys[i] for i in item], item_type),
                            pa.array(covered, pa.float64()), pa.array(runs, pa.list_(tile)),
                        ],
                        names=["key", "item", "covered", "tiles"],
                    )

        return rows.mapInArrow(scan, schema)

    found = reduce(DataFrame.unionByName, (_finished(search(part), part, more) for part, more in _parts(benchmark, item_key, item_text, min_match)))
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "covered", "tiles")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_match: int = MIN_MATCH,
    coverage: float = COVERAGE,
) -> DataFrame:
    """``docs`` without the rows in which ``find_items`` finds an item. Rows stay where they are read."""
    at = docs.columns.index(text)

    def clean(left: DataFrame, own: tuple[Broadcast, bool]) -> DataFrame:
        part, more = own

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(len(batch), bool)
                kept[[where for where, *_ in _in_batch(batch.column(at), part.value, min_match, coverage)]] = False
                yield batch.filter(pa.array(kept))

        return _finished(left.mapInArrow(keep, docs.schema), part, more)

    return reduce(clean, _parts(benchmark, item_key, item_text, min_match), docs)


def _in_batch(texts: pa.Array, known: _Items, min_match: int, coverage: float) -> Iterator[tuple]:
    listed = texts.to_pylist()
    for a, b in blocks_of(listed, BLOCK_CHARACTERS):
        for where, *rest in _found(listed[a:b], known, min_match, coverage):
            yield a + where, *rest


def _parts(benchmark: DataFrame, item_key: str, item_text: str, min_match: int) -> Iterator[tuple[Broadcast, bool]]:
    """The benchmark in parts of about ``PART_CHARACTERS``, one at least, each sent to all executors, and whether there are several."""
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).dropna(subset=["text"])
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // PART_CHARACTERS + 1
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(_Items([tuple(r) for r in own], min_match)), parts > 1


def _finished(df: DataFrame, part: Broadcast, more: bool) -> DataFrame:
    """``df``, which needs ``part``; of several parts each is used and released before the next is loaded."""
    if not more:
        return df
    df = written(df, "benchmark_part")
    part.unpersist()
    return df
