"""Ranked search over an inverted index, by term or by document, whichever suits a list.

``build_index`` splits the documents into shards and stores for each shard and term the
documents that hold it. A search sends each shard only the lists of the wanted terms. There
the short lists of a query are summed into one list of accumulators. From then on that list
counts as one more term with a highest score of its own, and the documents are
taken in order, a window at a time: only those lists are opened from which a document could
still enter the best, and the others are looked up for the documents that could.

Terms are runs of letters and digits, where every character beyond ASCII counts as a letter;
only A to Z are lower-cased. A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), and a
document scores whole numbers (BM25 with k = 0.8 and b = 0.9, in thousandths).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.llm.shared import arrow_types, written
from hitroll.operators.topk import top_n_per_group

BEST = 10
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text in a shard, unless a single text is longer.
SHARD_BYTES = 8_000_000
#: Term occurrences in the queries that search a shard together.
QUERY_TERMS = 500_000
#: A list is short if it has at most this part of a shard's documents.
SHORT = 1 / 16
#: Documents of the first window; each further one is twice as long.
WINDOW = 512

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: For each byte what it is in a term, or 0 if it is in none.
TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], np.uint8)


def _postings(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of the texts with the bounds of their lists, the documents and counts in these, and each text's length."""
    text = pa.concat_arrays([text.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    letters = TERM_BYTES[np.frombuffer(data, np.uint8)[at[0] : at[-1]]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = np.concatenate(([False], letters > 0, [False]))
    edge = inside[1:] != inside[:-1]
    # A text's first letter also begins a term if the text before it ends with one.
    joined = at[1:-1][inside[at[1:-1]] & inside[at[1:-1] + 1]]
    places = np.concatenate((np.flatnonzero(edge), np.repeat(np.unique(joined), 2)))
    places.sort()
    first, stop = places[::2], places[1::2]
    document = np.searchsorted(at, first, "right") - 1
    ends = np.concatenate(([0], np.cumsum(stop - first)))
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters[letters > 0])])
    coded = terms.dictionary_encode()
    pair, count = np.unique(coded.indices.to_numpy().astype(np.int64) * len(text) + document, return_counts=True)
    bounds = np.searchsorted(pair, np.arange(len(coded.dictionary) + 1) * len(text))
    return coded.dictionary, bounds, pair % len(text), count, np.bincount(document, minlength=len(text))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Parts of ``values`` as binary numbers of four bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64) * 4), pa.py_buffer(values.astype("<i4"))]
    ).cast(pa.binary())


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all whole texts, stored in the shared folder.

    It has a row for each shard and term: the ``documents`` of the shard that hold the term,
    the ``counts`` of the term in each, and their numbers ``holding`` and ``occurrences``.
    A shard's row without a term has the same for any term, and its documents' ``keys``.
    """
    key_type = docs.schema[key].dataType
    schema = f"shard long, term string, documents binary, counts binary, holding long, occurrences long, keys array<{key_type.simpleString()}>"
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(shard: int, keys: pa.Array, text: pa.Array) -> Iterator[pa.RecordBatch]:
        # Documents are numbered by key, so that of equal scores the first is the best.
        order = pc.sort_indices(keys)
        terms, bounds, documents, counts, lengths = _postings(text.take(order))
        whole = np.array([0, len(lengths)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard]), pa.nulls(1, pa.string()), _lists(np.arange(len(lengths)), whole), _lists(lengths, whole),
                pa.array([np.count_nonzero(lengths)]), pa.array([lengths.sum()]), pa.ListArray.from_arrays(pa.array(whole, pa.int32()), keys.take(order)),
            ],
            names=names,
        )
        if len(terms):
            sums = np.add.reduceat(counts, bounds[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(terms), shard)), terms.cast(pa.binary()).cast(pa.string()), _lists(documents, bounds), _lists(counts, bounds),
                    pa.array(np.diff(bounds)), pa.array(sums), pa.nulls(len(terms), pa.list_(keys.type)),
                ],
                names=names,
            )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, text = batch.columns
            read = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(read):
                before = read[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(read, before + SHARD_BYTES, "right")))
                yield from rows(shard, keys[start:stop], text[start:stop])
                shard, start = shard + 1, stop

    return written(docs.select(F.col(key), F.col(text)).mapInArrow(index, schema), "search-index")


def _first(scores: np.ndarray, documents: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores with their documents, ties by document."""
    order = np.lexsort((documents, -scores))[:n]
    return scores[order], documents[order]


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` highest sums above 0 over lists of (documents, scores), with their documents below ``size``."""
    summed = np.zeros(size, np.int64)
    for documents, scores in lists:
        if len(documents) <= size * SHORT:
            summed[documents] += scores
    lists = [x for x in lists if len(x[0]) > size * SHORT]
    held = np.flatnonzero(summed)
    if len(held):
        lists.append((held, summed[held]))
    lists.sort(key=lambda x: x[1].max())
    #: The highest sum of the first lists, of none to all.
    bounds = np.cumsum([0] + [scores.max() for _, scores in lists])
    found, documents_found, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    low, width = 0, WINDOW
    while low < size:
        high = min(size, low + width)
        # A document in none but the first ``closed`` lists stays at or below the last of the best.
        closed = int(np.searchsorted(bounds, least, "right")) - 1
        if closed == len(lists):
            break
        sums = np.zeros(high - low, np.int64)
        for documents, scores in lists[closed:]:
            a, b = np.searchsorted(documents, (low, high))
            sums[documents[a:b] - low] += scores[a:b]
        able = np.flatnonzero(sums)
        for i in reversed(range(closed)):
            able = able[sums[able] + bounds[i + 1] > least]
            if not len(able):
                break
            documents, scores = lists[i]
            at = np.minimum(np.searchsorted(documents, able + low), len(documents) - 1)
            sums[able] += np.where(documents[at] == able + low, scores[at], 0)
        able = able[sums[able] > least]
        found, documents_found = _first(np.concatenate((found, sums[able])), np.concatenate((documents_found, able + low)), best)
        least = found[-1] if len(found) == best else 0
        low, width = high, 2 * width
    return found, documents_found


def search(index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", best: int = BEST) -> DataFrame:
    """(key, rank, doc_id, score): the ``best`` highest-scoring documents of each query with a score above 0.

    Equal scores go by ascending document key, with those without a key last. Documents with
    equal keys each have their own row. Queries with equal keys are one query with the terms
    of all; a query without a term, or with none that a document holds, has no rows.
    """
    kind = index.schema["keys"].dataType.elementType
    lower = F.translate(text, UPPER, LOWER)
    terms = F.flatten(F.collect_list(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))))
    asked = queries.groupBy(F.col(key).alias("key")).agg(F.array_distinct(terms).alias("terms"))
    asked = written(asked.withColumn("query", F.monotonically_increasing_id()), "search-queries")
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    single = asked.select("query", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), F.explode("terms").alias("term"))

    documents, length = index.filter("term is null").agg(F.coalesce(F.sum("holding"), F.lit(0)), F.coalesce(F.sum("occurrences"), F.lit(0))).first()
    held = index.join(single.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holding").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    # Stored, its size is known; if it is small, the index stays where it is read.
    wanted = written(
        single.groupBy("term", "block").agg(F.collect_list("query").alias("queries")).join(held.select("term", weight.alias("weight")), "term"), "search-terms"
    )
    columns = ["shard", "block", "weight", "queries", "documents", "counts", "keys"]
    shards = index.filter("term is null").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(None).cast("long").alias("weight"), F.lit(None).cast("array<long>").alias("queries")
    )
    lists = index.join(wanted, "term").select(*columns).unionByName(shards.select(*columns))
    result = f"query long, doc_id {kind.simpleString()}, score long"
    key_type = arrow_types(index.select(F.element_at("keys", 1)).schema)[0]

    def look(table: pa.Table) -> pa.Table:
        rows = table.select(columns[2:]).to_pylist()
        shard = next(row for row in rows if row["queries"] is None)
        lengths = np.frombuffer(shard["counts"], "<i4").astype(np.int64)
        longer = 8 * (10 + 90 * lengths * documents // max(1, length))
        of_query: dict[int, list] = {}
        for row in rows:
            if row["queries"] is not None:
                at, count = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("documents", "counts"))
                scores = row["weight"] * (1_000_000_000 * count // (1000 * count + longer[at]))
                for query in row["queries"]:
                    of_query.setdefault(query, []).append((at, scores))
        found = [(query, *best_documents(lists, len(lengths), best)) for query, lists in of_query.items()]
        return pa.table(
            {
                "query": pa.array([query for query, scores, _ in found for _ in scores], pa.int64()),
                "doc_id": pa.array([shard["keys"][d] for _, _, at in found for d in at], key_type),
                "score": pa.array([int(s) for _, scores, _ in found for s in scores], pa.int64()),
            }
        )

    near = lists.groupBy("shard", "block").applyInArrow(look, result)
    ranked = top_n_per_group(near, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], best)
    return ranked.join(asked.select("query", "key"), "query").select(F.col("key").alias(key), F.col("rank").cast("int").alias("rank"), "doc_id", "score")
