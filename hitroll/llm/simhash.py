"""SimHash fingerprints and near-duplicate groups through a Gray-order hierarchical index.

A 64-bit fingerprint has a bit set where more than half of the text's shingle hashes
have it set. Two fingerprints that differ in few bits agree on some masked pattern:
of ``BANDS`` bands of bits at most ``max_bits`` differ, so at least
``BANDS - max_bits`` are equal. For each choice of that many bands the equal pattern
is an upper node of the index, and fingerprints below different patterns are never
compared. Below a node fingerprints are sorted by Gray rank, which puts similar ones
side by side, and runs of them form inner nodes that hold the bits their members
share. Two nodes whose shared bits already differ in more than ``max_bits`` places
are dropped with everything below them.

The search never lists the pairs of a group: a task links what it finds in place and
returns one edge a fingerprint. Exact copies are one fingerprint throughout. A node
with very many members is dealt out as pairs of parts, so no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitroll.llm.shared import written
from hitroll.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Bands of bits; with six, two are equal in any two fingerprints that differ in four bits.
BANDS = 6
#: Members of an upper node that one task compares; larger nodes are dealt out in parts of this size.
PART = 20_000
#: Fingerprints below an inner node, and node pairs opened at a time.
FAN, OPENED = 16, 20_000

#: The eight bits of every byte value, lowest first.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 if it has no word. Letters A to Z count as a to z."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()
    last = max(1, len(tokens) - words + 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[:last], stops[min(words, len(tokens)) - 1 :])], "<u8")
    # How often each byte value stands in each of the eight bytes gives the count of every bit.
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BITS
    bits = (counts * 2 > len(hashes)).ravel()
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row; the fingerprint is the signed long with the same 64 bits."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[key, "fingerprint"])

    rows = docs.select(F.col(key), F.col(text).alias(" text"))
    return rows.mapInArrow(hashed, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _masks(max_bits: int, bands: int = BANDS) -> list[int]:
    """Masks of every choice of bands that can be the equal ones, as signed longs."""
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    band = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(band, bands - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the reflected Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Links:
    """Joins positions into sets and tells each position's smallest fellow."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while True:
                nearer = self.root[self.root]
                if np.array_equal(nearer, self.root):
                    break
                self.root = nearer


def link_close(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the position of the first code of its group linked to it through close pairs.

    ``codes`` are unsigned, sorted by ``group`` and Gray rank.
    """
    n = len(codes)
    links = _Links(n)
    # Nodes level by level: where their codes start and end, the bits those share, and their pattern.
    change = np.flatnonzero(np.diff(group)) + 1
    first, end = np.concatenate(([0], change)), np.concatenate((change, [n]))
    levels = [(np.arange(n), codes, np.full(n, ~np.uint64(0)))]
    starts = np.arange(n)
    while True:
        # A node takes up to FAN neighbours of one group; the top level has one node a group.
        members = group[starts]
        new = np.concatenate(([True], np.diff(members) != 0))
        at = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
        heads = np.flatnonzero(at % FAN == 0)
        if len(heads) == len(starts):
            break
        _, pattern, shared = levels[-1]
        all_set = np.bitwise_and.reduceat(pattern | ~shared, heads)
        any_set = np.bitwise_or.reduceat(pattern & shared, heads)
        same = np.bitwise_and.reduceat(shared, heads) & ~(all_set ^ any_set)
        levels.append((np.append(heads, len(starts)), any_set & same, same))
        starts = starts[heads]
    assert len(starts) == len(first) == len(end)
    # Pairs of nodes that may hold close codes, opened from the top; a node is paired with itself too.
    open_ = [(len(levels) - 1, np.arange(len(starts)), np.arange(len(starts)))]
    while open_:
        level, a, b = open_.pop()
        if len(a) > OPENED:
            open_ += [(level, a[i : i + OPENED], b[i : i + OPENED]) for i in range(0, len(a), OPENED)]
            continue
        if level == 0:
            links.join(a, b)
            continue
        below = levels[level][0]
        size_a, size_b = below[a + 1] - below[a], below[b + 1] - below[b]
        pairs = size_a * size_b
        of = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        x, y = below[a][of] + nth // size_b[of], below[b][of] + nth % size_b[of]
        _, pattern, shared = levels[level - 1]
        keep = x < y if level == 1 else x <= y
        x, y = x[keep], y[keep]
        differing = np.bitwise_count((pattern[x] ^ pattern[y]) & shared[x] & shared[y])
        near = differing <= max_bits
        x, y = x[near], y[near]
        if len(x):
            open_.append((level - 1, x, y))
    return links.root


def _edges(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect every two fingerprints that differ in ``max_bits`` bits or fewer."""
    masks = F.array(*[F.lit(m) for m in _masks(max_bits)])
    under = distinct.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
        "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    nodes = under.groupBy("mask", "pattern").agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / PART).cast("int")
    shared = under.join(nodes, ["mask", "pattern"]).withColumn("parts", parts)
    # Every two parts of a node meet in one place, so each member goes to as many places as there are parts.
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    placed = shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    node = F.xxhash64("mask", "pattern", F.least("own", "other"), F.greatest("own", "other"))
    placed = placed.select(node.alias("node"), "fingerprint").repartition("node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches if b.num_rows]
        if not held:
            return
        group, codes = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((gray_rank(codes), group))
        group, codes = group[order], codes[order]
        root = link_close(codes, group, max_bits)
        linked = root != np.arange(len(root))
        ends = codes.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[linked]), pa.array(ends[root[linked]])], names=["src", "dst"])

    return placed.mapInArrow(search, "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(key, fingerprint, component_id) of every row.

    ``component_id`` is the smallest key that can be reached over links between
    fingerprints that differ in at most ``max_bits`` bits. Texts without a word have
    fingerprint 0 and are linked like any others. Rows with a null key take part
    and get the component of their text; it is null if nothing else is in it.
    """
    prints = written(fingerprints(docs, key, text, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    edges = _edges(distinct, max_bits)
    joined = connected_components(distinct.select(F.col("fingerprint").alias("id")), edges)
    named = joined.join(distinct, joined["id"] == distinct["fingerprint"]).select("fingerprint", "component", "least")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(key, "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
