"""Token ids of a corpus in sharded binary files with constant-time access by key.

``write_store`` sorts the documents by key, encodes them and writes two tables:

* ``shards``: blocks of raw ids, two or four bytes each, with the keys and lengths
  of their documents. Spark's writer commits them, so a task that runs again after
  a lost executor leaves no half-written or double shard.
* ``index``: a minimal perfect hash for each bucket of keys. A key's slot holds a
  32-bit fingerprint and the shard and position of its document.

``locate`` finds keys through the index alone, ``read_documents`` turns the files
back into one row of ids a document, and ``fetch`` joins the two.

A null text has no ids but the end id. A null key is a key of its own. Documents
with equal keys lie side by side, and a lookup returns all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitroll.llm import perfect_hash
from hitroll.llm.encoder import definition, encoder
from hitroll.llm.shared import arrow_types, blocks_of

#: Characters encoded, and written as one block, at a time.
BLOCK_CHARACTERS = 1_000_000
#: Keys that share one perfect hash.
BUCKET_KEYS = 16_384
END_ID = 0


def write_store(
    docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", tokenizer_file: str | None = None
) -> None:
    """Encode every whole ``text`` in ascending order of ``key`` and write shards and index under ``path``."""
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(definition(tokenizer_file))
    key_type = docs.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField("shard", T.IntegerType()),
            T.StructField("first_document", T.LongType()),
            T.StructField("first_id", T.LongType()),
            T.StructField("keys", T.ArrayType(key_type)),
            T.StructField("lengths", T.ArrayType(T.IntegerType())),
            T.StructField("width", T.IntegerType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec.value)
        kind = np.dtype("<u2" if enc.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        end = np.array([END_ID], "<u4").tobytes()
        shard, documents, ids_before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in blocks_of(texts, BLOCK_CHARACTERS):
                coded = enc.encode(texts[a:b])
                ids = np.frombuffer(end.join((*coded, b"")), "<u4").astype(kind)
                columns = (
                    [shard], [documents], [ids_before], [batch.column(0)[a:b].to_pylist()],
                    [[len(c) // 4 + 1 for c in coded]], [kind.itemsize], [ids.tobytes()],
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=schema.names
                )
                documents, ids_before = documents + b - a, ids_before + len(ids)

    types = arrow_types(schema)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(blocks, schema).write.parquet(f"{path}/shards")
    _index(spark, path).write.parquet(f"{path}/index")


def _bucket(buckets: int):
    return F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket")


def _index(spark: SparkSession, path: str) -> DataFrame:
    """One row for each bucket of keys: bit fields, then fingerprint and address by slot."""
    listed = spark.read.parquet(f"{path}/shards").select(
        "shard", "first_document", F.posexplode("keys").alias("nth", "key")
    )
    entries = (
        listed.withColumn("hash", F.xxhash64("key"))
        .groupBy("hash", "shard")
        .agg(F.min(F.col("first_document") + F.col("nth")).alias("document"), F.count("*").alias("documents"))
    )
    buckets = entries.count() // BUCKET_KEYS + 1

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        hashes = pdf["hash"].to_numpy(np.int64).view(np.uint64)
        fields = perfect_hash.build(hashes)
        by_slot = pdf.iloc[np.argsort(perfect_hash.slots(fields, hashes))]
        return pd.DataFrame(
            {
                "bucket": [pdf["bucket"].iat[0]],
                "buckets": [buckets],
                "fields": [fields],
                "fingerprints": [_fingerprints(by_slot["hash"].to_numpy(np.int64)).tobytes()],
                "shards": [by_slot["shard"].to_numpy("<i4").tobytes()],
                "firsts": [by_slot["document"].to_numpy("<i8").tobytes()],
                "counts": [by_slot["documents"].to_numpy("<i8").tobytes()],
            }
        )

    return (
        entries.select(_bucket(buckets), "hash", "shard", "document", "documents")
        .groupBy("bucket")
        .applyInPandas(
            build,
            "bucket int, buckets int, fields array<binary>, fingerprints binary, shards binary, firsts binary, counts binary",
        )
    )


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """32 bits of a key's hash that neither its bucket nor its slot tells."""
    return (perfect_hash.mixed(hashes.view(np.uint64), 0) >> np.uint64(32)).astype("<u4")


def locate(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """(key, shard, document) of every stored document that has one of ``keys`` (their first column).

    A key that is not stored gets no row, but for one in four billion whose
    fingerprint agrees by chance.
    """
    index = spark.read.parquet(f"{path}/index")
    row = index.select("buckets").first()
    key_type = keys.schema[0].dataType
    asked = keys.select(F.col(keys.columns[0]).alias("key")).distinct().withColumn("hash", F.xxhash64("key"))
    asked = asked.select(_bucket(row["buckets"] if row else 1), "key", "hash")

    def look_up(wanted: pa.Table, stored: pa.Table) -> pa.Table:
        if not wanted.num_rows or not stored.num_rows:
            return out_schema.empty_table()
        entry = stored.to_pylist()[0]
        hashes = wanted["hash"].to_numpy()
        slot = perfect_hash.slots(entry["fields"], hashes.view(np.uint64))
        found = (slot >= 0) & (np.frombuffer(entry["fingerprints"], "<u4")[slot] == _fingerprints(hashes))
        columns = [wanted["key"].filter(pa.array(found))]
        columns += [np.frombuffer(entry[c], t)[slot[found]] for c, t in (("shards", "<i4"), ("firsts", "<i8"), ("counts", "<i8"))]
        return pa.table(columns, schema=out_schema)

    schema = (
        T.StructType([T.StructField("key", key_type)])
        .add("shard", "integer").add("first", "long").add("documents", "long")
    )
    out_schema = pa.schema(list(zip(schema.names, arrow_types(schema))))
    found = asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(look_up, schema)
    return found.select(
        "key", "shard", F.explode(F.expr("sequence(first, first + documents - 1)")).alias("document")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(shard, document, start, ids) of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers with the end id last.
    """
    shards = spark.read.parquet(f"{path}/shards")
    # One row a shard, so the running total over all of them is small.
    ends = shards.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    starts = ends.select(
        "shard", F.expr("sum(n) over (order by shard rows between unbounded preceding and current row) - n").alias("shard_start")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                raw = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4").tobytes()
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                firsts = ends - lengths
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, block["shard"], np.int32)),
                        pa.array(block["first_document"] + np.arange(n)),
                        pa.array(block["first_id"] + firsts),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(firsts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["shard", "document", "within", "ids"],
                )

    rows = shards.select("shard", "first_document", "first_id", "lengths", "width", "ids").mapInArrow(
        split, "shard int, document long, within long, ids binary"
    )
    return rows.join(F.broadcast(starts), "shard").select(
        "shard", "document", (F.col("shard_start") + F.col("within")).alias("start"), "ids"
    )


def fetch(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """(key, start, ids) of every stored document that has one of ``keys``."""
    return locate(spark, path, keys).join(read_documents(spark, path), ["shard", "document"]).select("key", "start", "ids")
