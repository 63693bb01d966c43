"""Packs tokenised documents into sequences of a fixed length by harmonic classes.

A piece longer than ``capacity / (k + 1)`` and no longer than ``capacity / k`` belongs
to class k, and every sequence of class k takes k pieces. Each worker fills its own
sequences, so nothing is shuffled and no worker waits for another. A document is cut
into full sequences first. A rest that would leave much of its class's space empty
gives up one piece of exactly the largest size of a class that it can fill, and what
remains is treated in the same way. The few sequences that a worker has open at its
end are put together where they fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitroll.llm.encoder import definition, encoder
from hitroll.llm.shared import blocks_of

CAPACITY = 1024
END_ID = 0
#: The part of a sequence that a class may leave empty before a document is cut once more.
SPARE = 1 / 64
BLOCK_CHARACTERS = 1_000_000


def cut(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` tokens, in order."""
    full, rest = divmod(tokens, capacity)
    lengths = [capacity] * full
    while rest:
        per_bin = capacity // rest
        if capacity - per_bin * rest > SPARE * capacity:
            piece = capacity // (per_bin + 1)
        else:
            piece = rest
        lengths.append(piece)
        rest -= piece
    return lengths


class Packer:
    """The open sequences of one worker; ``add`` and ``close`` return the pieces of finished ones."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _finish(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for piece in pieces:
            out.append((*piece, self.next_sequence, offset))
            offset += piece[2]
        self.next_sequence += 1
        return out

    def add(self, piece: tuple) -> list[tuple]:
        """``piece``: key, start, length and whatever else belongs to it."""
        per_bin = self.capacity // piece[2]
        held = self.open.setdefault(per_bin, [])
        held.append(piece)
        return self._finish(self.open.pop(per_bin)) if len(held) == per_bin else []

    def close(self) -> list[tuple]:
        bins: list[tuple[int, list[tuple]]] = []
        for pieces in sorted(self.open.values(), key=lambda p: -sum(x[2] for x in p)):
            size = sum(x[2] for x in pieces)
            at = next((i for i, (used, _) in enumerate(bins) if used + size <= self.capacity), None)
            if at is None:
                bins.append((size, pieces))
            else:
                bins[at] = (bins[at][0] + size, bins[at][1] + pieces)
        self.open = {}
        return [x for _, pieces in bins for x in self._finish(pieces)]


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Encode every whole ``text``, end it with the end id, and lay all ids out in sequences.

    One row a piece: (key, start, ids, doc_tokens, sequence_id, offset). ``start`` counts
    the document's ids before the piece, ``ids`` are little-endian unsigned 32-bit
    integers, ``offset`` is the piece's place in its sequence. A null or empty text is
    the end id alone. Rows with equal or null keys are packed like any others.
    """
    spec = docs.sparkSession.sparkContext.broadcast(definition(tokenizer_file))
    end = np.array([END_ID], "<u4").tobytes()
    schema = (
        T.StructType([T.StructField("key", docs.schema[key].dataType)])
        .add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")
        .add("sequence_id", "long").add("offset", "long")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec.value)
        # Sequence numbers of a task start at its own multiple of 2^36.
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        key_type = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        for batch in batches:
            key_type = batch.column(0).type
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in blocks_of(texts, BLOCK_CHARACTERS):
                done = []
                for k, ids in zip(keys[a:b], enc.encode(texts[a:b])):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for n in cut(total, capacity):
                        done += packer.add((k, start, n, ids[4 * start : 4 * (start + n)], total))
                        start += n
                if done:
                    yield rows(done)
        if last := packer.close():
            yield rows(last)

    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(pack, schema)
        .select(F.col("key").alias(key), "start", "ids", "doc_tokens", "sequence_id", "offset")
    )
