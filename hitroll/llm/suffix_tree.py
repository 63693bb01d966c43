"""Scores texts with a probabilistic suffix tree and with plain word frequencies.

The tree predicts each byte of a text from the longest run of bytes before it that the tree
has as a state (Ron, Singer and Tishby, "The Power of Amnesia", 1996). A run reaches back to
the space before the word, however long the word is. For the first bytes of a word it goes
on into the word before, up to four bytes in all. A run becomes a state if it stands in the
training text ``LEAST`` times and what follows it diverges from what follows the next shorter
run, or if a longer state needs it. Each state's distribution is smoothed with that of its
parent, and the first with an even one.

So a word's first three bytes (its head) depend on a few bytes before them and all others on
the word alone. Distinct heads and words are scored once each. Their bytes go, with the runs
before them, to the tasks that hold all runs with the same last three bytes. There the tree
grows a byte at a time, only where runs are still frequent.

Texts are taken in lower case (A to Z) as words with a space before and after each, and an end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitroll.llm.perfect_hash import mixed
from hitroll.llm.shared import blocks_of, written

#: Times that a context must stand in the training text to be a state.
LEAST = 10
#: Divergence, in nats a byte, from which a context is worth a state.
DIVERGENCE = 0.01
#: Part of the training text from which words and heads go to the tasks with their probabilities.
FREQUENT_SHARE = 1e-6
#: Bytes of a word that depend on the word before, and those that are looked back at for them.
HEAD, BACK = 3, 4
#: Added to each word's count in the frequency score.
ADDED = 0.1

BLOCK_CHARACTERS = 1_000_000
#: Bytes to predict that one task has at a time.
TOGETHER = 1_000_000
#: White space never stands in a word, so it is free for what is around words and texts.
START, END = ord(" "), ord("\n")


def _ranges(first: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """For each place in ``first`` it and those after it (or before, with ``step`` -1), ``sizes`` in all."""
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(first, sizes) + step * nth


class Reader:
    """Turns blocks of texts into words: their hashes, and where each begins and ends."""

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, first places and ends of all words, and the number of each text's first word. An end is a word without letters."""
        words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
        plain = [b"".join(w + b" " for w in held) for held in words]
        self.bytes = np.frombuffer(b"".join(b"\n\n\n " + t + b"\n" for t in plain), np.uint8)
        # A keyed hash, as texts can hold long words that a sum over their bytes doesn't tell apart.
        hashes = hash_array(np.array([w for held in words for w in (*held, b"")], object), categorize=False)
        inside = np.concatenate(([False], (self.bytes != START) & (self.bytes != END), [False]))
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        sizes = np.array([len(t) + 5 for t in plain])
        ends = np.cumsum(sizes) - 1
        first, stop = np.concatenate((edge[::2], ends)), np.concatenate((edge[1::2], ends))
        order = np.argsort(first)
        first, stop = first[order], stop[order]
        return hashes, first, stop, np.searchsorted(first, ends + 1 - sizes)

    def heads(self, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and places of the first bytes of all words, each with the ``BACK`` bytes before it, and the words' numbers."""
        sizes = np.minimum(stop - first + 1, HEAD)
        at = _ranges(first, sizes)
        code = self.bytes[at].astype(np.uint64)
        for back in range(1, BACK + 1):
            code |= self.bytes[at - back].astype(np.uint64) << np.uint64(8 * back)
        return mixed(code, 5), at, np.repeat(np.arange(len(first)), sizes)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive parts of ``data`` with ``sizes`` items each, as binary values."""
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64) * data.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def count_words(docs: DataFrame, text: str, trains: Column) -> DataFrame:
    """(row, word, spelled, head, n): every distinct word and head of ``docs`` and how often it stands where ``trains`` holds.

    ``word`` is a hash. A head is spelled as the bytes before it and itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            texts, counted = (column.to_pylist() for column in batch.columns)
            for a, b in blocks_of(texts, BLOCK_CHARACTERS):
                hashes, first, stop, starts = reader.read(texts[a:b])
                weight = np.repeat(np.array(counted[a:b], float), np.diff(np.append(starts, len(hashes))))
                heads, place, of = reader.heads(first, stop)
                for keys, begin, end, n, head in ((hashes, first, stop, weight, False), (heads, place - BACK, place + 1, weight[of], True)):
                    words, at, which = np.unique(keys, return_index=True, return_inverse=True)
                    sizes = (end - begin)[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(words.view(np.int64)), _binary(reader.bytes[_ranges(begin[at], sizes)], sizes),
                            pa.array(np.full(len(words), head)), pa.array(np.bincount(which, n).astype(np.int64)),
                        ],
                        names=["word", "spelled", "head", "n"],
                    )

    found = docs.select(F.col(text), F.coalesce(trains, F.lit(False))).mapInArrow(count, "word long, spelled binary, head boolean, n long")
    return written(found.groupBy("word", "spelled", "head").agg(F.sum("n").alias("n")).withColumn("row", F.monotonically_increasing_id()), "corpus-words")


def _to_predict(spelled: pa.Array, head: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of heads and words, places of those to predict, the numbers of bytes before them, and whose they are.

    Of a head that is the last byte, of a word all after its head and the space that ends it.
    """
    heads = np.array(head.to_pylist(), bool)
    parts = [w if h else b" " + w + b" " for w, h in zip(spelled.to_pylist(), heads)]
    data, sizes = np.frombuffer(b"".join(parts), np.uint8), np.array([len(w) for w in parts], np.int64)
    before = np.where(heads, BACK, HEAD + 1)
    count = np.maximum(sizes - before, 0)
    return data, _ranges(np.cumsum(sizes) - sizes + before, count), _ranges(before, count), np.repeat(np.arange(len(parts)), count)


def _short_runs(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each run of two bytes and the next in ascending order, the nearest first, and its count: 2^24 at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**24, np.int64)
        for batch in batches:
            data, at, _, word = _to_predict(*batch.columns[:2])
            code = (data[at - 1].astype(np.int64) << 16) | (data[at - 2].astype(np.int64) << 8) | data[at]
            codes, which = np.unique(code, return_inverse=True)
            total[codes] += np.bincount(which, batch.column(2).to_numpy()[word], len(codes)).astype(np.int64)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], names=["code", "n"])

    sums = words.filter("n > 0").select("spelled", "head", "n").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    code, n = (column.to_numpy() for column in sums.toArrow().columns)
    order = np.argsort(code)
    return code[order], n[order]


def _counts_at(short: tuple[np.ndarray, np.ndarray], near: np.ndarray, following: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """How often the nearest ``depth`` bytes stand, how many bytes follow them, and how often the given one does."""
    code, n = short
    context = (code >> 8) >> 8 * (2 - depth)
    pairs, which = np.unique(context << 8 | code & 255, return_inverse=True)
    counts = np.bincount(which, n, len(pairs))
    contexts, first = np.unique(pairs >> 8, return_index=True)
    wanted = near >> 8 * (2 - depth)

    def look_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(asked))
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        return np.where(keys[at] == asked, values[at], 0)

    totals = np.add.reduceat(counts, first) if len(first) else counts
    kinds = np.diff(np.append(first, len(pairs)))
    return look_up(contexts, totals, wanted), look_up(contexts, kinds, wanted), look_up(pairs, counts, wanted << 8 | following)


def predicted(before: np.ndarray, sizes: np.ndarray, following: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the probability of each byte ``following`` after its longest state.

    ``before`` has for each of them the ``sizes`` (3 at least) bytes before it, the nearest first, and ``n``
    counts how often this stands in the training text. Everything that stands there after the
    same three bytes must be among them. Runs of up to two bytes are counted in ``short``;
    they are states whatever follows them.
    """
    starts = np.cumsum(sizes) - sizes
    near = before[starts].astype(np.int64) << 8 | before[starts + 1]
    following = following.astype(np.int64)
    p = np.full(len(sizes), 1 / 256)
    for depth in range(3):
        total, kinds, count = _counts_at(short, near, following, depth)
        state = total >= (LEAST if depth else 1)
        p = np.where(state, (count + kinds * p) / np.maximum(total + kinds, 1), p)
    #: Bytes whose run of this length is frequent, with their node and what is known of the shorter run.
    at = np.flatnonzero(state)
    node, total, count = near[at], total[at], count[at]
    levels = []
    while len(at):
        depth += 1
        nodes, of = np.unique(node << 8 | before[starts[at] + depth - 1], return_inverse=True)
        pairs, first, pair = np.unique(of << 8 | following[at], return_index=True, return_inverse=True)
        new_total, new_count = np.bincount(of, n[at], len(nodes)), np.bincount(pair, n[at], len(pairs))
        owner, seen = pairs >> 8, new_count > 0
        kinds = np.bincount(owner, seen, len(nodes))
        share = new_count[seen] / new_total[owner[seen]]
        gain = share * np.log(share / (count[first] / total[first])[seen])
        frequent = new_total >= LEAST
        useful = frequent & (np.bincount(owner[seen], gain, len(nodes)) >= DIVERGENCE)
        levels.append((at, of, nodes >> 8, useful, new_total[of], kinds[of], new_count[pair]))
        deeper = frequent[of] & (sizes[at] > depth)
        at, node, total, count = at[deeper], of[deeper], new_total[of][deeper], new_count[pair][deeper]
    # A state's shorter runs are states too. The nodes of the first level have none that count.
    for (_, _, parents, useful, *_), (_, _, _, shorter, *_) in zip(levels[:0:-1], levels[-2::-1]):
        shorter[parents[useful]] = True
    for at, of, _, useful, total, kinds, count in levels:
        state = useful[of]
        p[at[state]] = ((count + kinds * p[at]) / np.maximum(total + kinds, 1))[state]
    return np.log10(p)


def word_scores(words: DataFrame) -> DataFrame:
    """(row, log): log10 of the probability of each head, and of each word after its head; words without more have no row."""
    spark = words.sparkSession
    short = spark.sparkContext.broadcast(_short_runs(words))
    buckets = (words.agg(F.sum(F.octet_length("spelled") + 1)).first()[0] or 0) // TOGETHER + 1
    columns = ["bucket", "base", "at", "n", "following", "sizes", "before"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spelled, head, n = batch.columns
            data, at, sizes, word = _to_predict(spelled, head)
            last_three = data[at - 1].astype(np.uint64) << np.uint64(16) | data[at - 2].astype(np.uint64) << np.uint64(8) | data[at - 3]
            bucket = (mixed(last_three, 3) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            at, word, sizes = at[order], word[order], sizes[order]
            present, held = np.unique(bucket, return_counts=True)
            bytes_held = np.add.reduceat(sizes, np.cumsum(held) - held) if len(held) else held
            rows = row.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(present), pa.array(np.full(len(present), rows[0] if len(rows) else 0)), _binary((rows - rows[:1])[word].astype(np.int32), held),
                    _binary(n.to_numpy()[word], held), _binary(data[at], held), _binary(sizes.astype(np.int32), held), _binary(data[_ranges(at - 1, sizes, -1)], bytes_held),
                ],
                names=columns,
            )

    def score(table: pa.Table) -> pa.Table:
        parts = {c: [x.as_py() for x in table[c]] for c in columns[2:]}
        joined = lambda c, kind: np.frombuffer(b"".join(parts[c]), kind)
        log = predicted(joined("before", np.uint8), joined("sizes", np.int32).astype(np.int64), joined("following", np.uint8), joined("n", np.int64), short.value)
        return pa.table({"base": table["base"], "at": table["at"], "log": _binary(log.astype(np.float32), np.array([len(x) for x in parts["following"]]))})

    def add(table: pa.Table) -> pa.Table:
        at, log = (np.frombuffer(b"".join(x.as_py() for x in table[c]), kind) for c, kind in (("at", np.int32), ("log", np.float32)))
        rows, which = np.unique(at, return_inverse=True)
        return pa.table({"row": rows.astype(np.int64) + table["base"][0].as_py(), "log": np.bincount(which, log)})

    dealt = words.select("row", "spelled", "head", "n").mapInArrow(deal, "bucket long, base long, at binary, n binary, following binary, sizes binary, before binary")
    return dealt.groupBy("bucket").applyInArrow(score, "base long, at binary, log binary").groupBy("base").applyInArrow(add, "row long, log double")


def score_texts(docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``base_score`` is the text's log10 probability by word frequencies, ``score`` that
    by the suffix tree, both learned from all texts for which ``trains`` holds. Tokens are the
    words and one end. A null text is empty: an end alone. Without training texts every
    token is unknown and every byte equally likely.
    """
    counted = count_words(docs, text, trains)
    words = written(counted.join(word_scores(counted), "row", "left").select("word", "head", "n", F.coalesce("log", F.lit(0.0)).alias("log")), "word-scores")
    tokens, distinct = words.filter("not head").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    frequent = F.col("n") >= max(1, FREQUENT_SHARE * tokens)

    def top(head: bool) -> tuple[np.ndarray, ...]:
        table = words.filter(frequent & (F.col("head") == head)).select("word", "n", "log").toArrow()
        keys, n, log = (column.to_numpy() for column in table.columns)
        order = np.argsort(keys.view(np.uint64))
        return keys.view(np.uint64)[order], np.log10(n + ADDED)[order], log[order]

    shipped = docs.sparkSession.sparkContext.broadcast((top(False), top(True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        row = TaskContext.get().partitionId() << 36

        def looked_up(keys: np.ndarray, table: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            """Whether each key is in the table, and its values there or 0."""
            if not len(table[0]):
                return np.zeros(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
            at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
            known = table[0][at] == keys
            return known, *(np.where(known, values[at], 0.0) for values in table[1:])

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in blocks_of(texts, BLOCK_CHARACTERS):
                found, first, stop, starts = reader.read(texts[a:b])
                heads, _, of = reader.heads(first, stop)
                known, base, log = looked_up(found, shipped.value[0])
                head_known, _, head_log = looked_up(heads, shipped.value[1])
                rare = np.concatenate((found[~known], heads[~head_known]))
                text = np.searchsorted(starts, np.concatenate((np.flatnonzero(~known), of[~head_known])), "right")
                cuts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=b - a + 1)[1:]))).astype(np.int32)
                tree = np.add.reduceat(log + np.bincount(of, head_log, len(found)), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + b - a)), batch.column(0)[a:b],
                        pa.array(np.diff(np.append(starts, len(found)))), pa.array(np.add.reduceat(known, starts, dtype=np.int64)),
                        pa.array(np.add.reduceat(base, starts)), pa.array(tree),
                        pa.ListArray.from_arrays(cuts, rare[np.argsort(text, kind="stable")].view(np.int64)),
                    ],
                    names=["row", "key", "n_tokens", "frequent", "base", "score", "rare"],
                )
                row += b - a

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"row long, key {key_type}, n_tokens long, frequent long, base double, score double, rare array<long>"
    scored = written(docs.select(F.col(key), F.col(text)).mapInArrow(score, schema), "text-scores")
    looked_up = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row")
        .agg(
            F.sum(F.when(~F.col("head"), F.log10(F.col("n") + ADDED))).alias("rare_base"), F.count_if(~F.col("head") & (F.col("n") > 0)).alias("rare_known"),
            F.sum("log").alias("rare_score"),
        )
    )
    norm = float(np.log10(tokens + ADDED * (distinct + 1)))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
