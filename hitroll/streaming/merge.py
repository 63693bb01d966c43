"""Exactly-once merging of micro-batches into tables kept under one folder.

Structured Streaming re-runs a micro-batch after a failure with the same batch id
and the same rows. Every write here goes to the partition ``batch_id=<id>`` with
dynamic partition overwrite, and every decision ("is this line new?") consults only
partitions of *earlier* batches, so a replayed batch rewrites exactly what it wrote
before: no loss, no duplicates. Progress lives in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.sources.hit_lines import LINE_KEY, complete_tokens, typed_hit_columns

BATCH = "batch_id"


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of a single file; empty for a folder, whose files arrive one by one."""
    fs, p = _located(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    status = fs.getFileStatus(p)
    return f"{status.getLen()}-{status.getModificationTime()}"


FOLDER = "folder"


def folder_of(file_col: str = "file") -> F.Column:
    """Run folder of an output file: everything before its last '/'."""
    return F.regexp_extract(F.col(file_col), r"^(.*)/[^/]*$", 1)


def write_batch(df: DataFrame, path: str, batch_id: int, by_folder: bool = False) -> None:
    """Write ``df`` as partition batch_id=<id> of ``path``, replacing only that partition.

    With ``by_folder`` the rows are also partitioned by run folder, so later
    batches can read back only the folders they touch.
    """
    out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    parts = [BATCH]
    if by_folder:
        out = out.withColumn(FOLDER, folder_of())
        parts = [FOLDER, BATCH]
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def scan(spark: SparkSession, path: str, schema: str, by_folder: bool = False, batched: bool = True) -> DataFrame:
    """Read a store with its declared schema (partition columns included).

    A declared schema makes a store that holds no rows yet (only a success marker
    after an empty batch) read as an empty typed frame.
    """
    full = schema + (f", {FOLDER} string" if by_folder else "") + (f", {BATCH} bigint" if batched else "")
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def earlier(spark: SparkSession, path: str, batch_id: int, schema: str, by_folder: bool = False) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first write)."""
    return scan(spark, path, schema, by_folder).filter(F.col(BATCH) < batch_id)


def batch_rows(spark: SparkSession, path: str, schema: str, batch_id: int, by_folder: bool = False) -> DataFrame:
    """Rows written by batch ``batch_id``, without the partition columns."""
    rows = scan(spark, path, schema, by_folder).filter(F.col(BATCH) == batch_id)
    return rows.drop(BATCH, FOLDER)


def read_all(spark: SparkSession, path: str, schema: str, by_folder: bool = False, batched: bool = True) -> DataFrame:
    return scan(spark, path, schema, by_folder, batched).drop(BATCH, FOLDER)


def earlier_keys(spark: SparkSession, path: str, schema: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """(file, line_no) written by earlier batches for the run folders present in ``batch``.

    The folder list of one batch is small, so it is fetched once and used as a
    partition filter: only those folders' partitions are read, not the whole store.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file string, line_no bigint")
    folders = [r[0] for r in batch.select(folder_of().alias("f")).distinct().collect()]
    stored = scan(spark, path, schema, by_folder=True)
    return stored.filter(F.col(FOLDER).isin(folders) & (F.col(BATCH) < batch_id)).select(*LINE_KEY)


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest batch id of a store, or of those below ``before``, from the names of its folders."""
    if not path_exists(spark, path):
        return None
    fs, p = _located(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    ids = [int(name.split("=")[1]) for name in names if name.startswith(f"{BATCH}=")]
    return max((i for i in ids if before is None or i < before), default=None)


def latest_snapshot(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The snapshot written by the highest batch id (below ``before``); no other is read."""
    newest = newest_batch(spark, path, before)
    return scan(spark, path, schema).filter(F.col(BATCH) == F.lit(-1 if newest is None else newest)).drop(BATCH)


TYPED_SCHEMA = (
    "file string, line_no bigint, aligned_at timestamp, cds string, subject string, "
    "identity double, evalue string, score int"
)
QUARANTINE_SCHEMA = "file string, line_no bigint, line string, reason string"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Complete lines of a batch, typed as in the hits table, one per (file, line_no)."""
    return complete_tokens(lines).select(*LINE_KEY, "aligned_at", *typed_hit_columns()).dropDuplicates(LINE_KEY)


def new_lines(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Lines of this batch not taken by an earlier batch.

    Earlier keys are read only for the run folders in the batch (partition
    pruning) and then only for its files, so the anti-join shuffles a small slice
    of the store rather than everything merged so far.
    """
    typed = typed_lines(batch)
    files = typed.select("file").distinct()
    seen = earlier_keys(spark, seen_path, TYPED_SCHEMA, typed, batch_id).join(files, "file", "left_semi")
    return typed.join(seen, LINE_KEY, "left_anti")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Add a batch's new typed lines to ``root``/hits and its bad lines to ``root``/quarantine.

    Returns the new typed lines as written (read back from storage).
    """
    from hitroll.plans.audits import bad_lines

    hits_path, q_path = f"{root}/hits", f"{root}/quarantine"
    fresh = new_lines(spark, batch, hits_path, batch_id)
    write_batch(fresh, hits_path, batch_id, by_folder=True)
    bad = bad_lines(batch)
    q_seen = earlier_keys(spark, q_path, QUARANTINE_SCHEMA, bad, batch_id)
    write_batch(bad.join(q_seen, LINE_KEY, "left_anti"), q_path, batch_id, by_folder=True)
    return batch_rows(spark, hits_path, TYPED_SCHEMA, batch_id, by_folder=True)


def add_to_snapshot(
    spark: SparkSession, delta: DataFrame, keys: list[str], value: str, path: str, batch_id: int, schema: str
) -> None:
    """Snapshot(batch) = snapshot(latest earlier batch) + delta, summed per key."""
    prev = latest_snapshot(spark, path, schema, before=batch_id).select(*keys, value)
    merged = prev.unionByName(delta.select(*keys, value)).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
    write_batch(merged, path, batch_id)
