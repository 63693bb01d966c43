"""Streaming and incremental jobs over aligner output.

hit_lines is read as a file stream; each micro-batch is one arriving batch of
output files. All jobs share the exactly-once merge of ``streaming.merge``; the
running tables are catalog-sized (one row per gene, KO or gene-hour), so they are
rebuilt per batch from the small previous snapshot plus the batch delta, while the
large line data is touched once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.operators import tables as ops
from hitroll.plans import database, rollup
from hitroll.session import output_root
from hitroll.sources.tables import HIT_LINES_SCHEMA, stream_table, table_path
from hitroll.streaming import merge
from hitroll.streaming.alarms import share_alarms

COUNTS_SCHEMA = "cds string, hits bigint"
HOURLY_SCHEMA = "window_start timestamp, cds string, lines bigint"
DAILY_SCHEMA = "day date, cds string, hits bigint"
HOUR_MICROS = 3_600_000_000


# Layout version of the stream stores and checkpoints; a change of layout gets a
# new number so state written by an older layout is never resumed.
STATE_LAYOUT = "v2"


def _root(spark: SparkSession, job: str, data_dir: str, table: str = "hit_lines") -> str:
    """Stable folder for one job over one source, so a rerun resumes from its checkpoint.

    A table in a folder grows by new files. A table that is a single file can only
    be replaced, and a replaced file is another source that is read from its start.
    """
    source = data_dir.rstrip("/") + merge.file_version(spark, table_path(data_dir, table))
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{STATE_LAYOUT}/{job}/{tag}"


def _run(spark: SparkSession, data_dir: str, root: str, handle, max_files: int | None = None) -> None:
    src = stream_table(spark, data_dir, "hit_lines", HIT_LINES_SCHEMA)
    w = src.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    if max_files:
        w = w.option("maxFilesPerTrigger", max_files)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_hit_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream aligner lines into the typed hits table exactly once; bad lines go to quarantine.

    Returns the target table: one row per distinct complete line with its time.
    """
    root = root or _root(spark, "ingest", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.ingest_batch(batch.sparkSession, batch, batch_id, root)

    _run(spark, data_dir, root, handle)
    return merge.read_all(spark, f"{root}/hits", merge.TYPED_SCHEMA, by_folder=True).select(
        "file", "line_no", "aligned_at", "cds", "subject", "identity", "evalue", "score"
    )


def _count_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = merge.ingest_batch(spark, batch, batch_id, root)
        delta = fresh.groupBy("cds").agg(F.count("*").alias("hits"))
        merge.add_to_snapshot(spark, delta, ["cds"], "hits", f"{root}/gene_counts", batch_id, COUNTS_SCHEMA)

    return handle


def stream_gene_hit_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running hits per gene, published as a new snapshot after every batch."""
    root = root or _root(spark, "gene_counts", data_dir)
    _run(spark, data_dir, root, _count_handler(root))
    return merge.latest_snapshot(spark, f"{root}/gene_counts", COUNTS_SCHEMA)


def stream_hourly_gene_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hits per gene per UTC hour of alignment time; late lines update their old hour."""
    root = root or _root(spark, "hourly", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = merge.ingest_batch(s, batch, batch_id, root).filter(F.col("aligned_at").isNotNull())
        hour = F.timestamp_micros(F.floor(F.unix_micros("aligned_at") / HOUR_MICROS) * HOUR_MICROS)
        delta = fresh.groupBy(hour.alias("window_start"), "cds").agg(F.count("*").alias("lines"))
        merge.add_to_snapshot(s, delta, ["window_start", "cds"], "lines", f"{root}/hourly", batch_id, HOURLY_SCHEMA)

    _run(spark, data_dir, root, handle)
    return merge.latest_snapshot(spark, f"{root}/hourly", HOURLY_SCHEMA)


def stream_gene_share_alarms(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alarms for genes whose share of the hits rises lastingly, renewed after every batch.

    Hits per gene and UTC day are merged exactly once. The alarms follow from them, so late
    lines correct those of their day and after. Each batch's alarms are kept in ``root``/alarms.
    """
    root = root or _root(spark, "share_alarms", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = merge.ingest_batch(s, batch, batch_id, root).filter(F.col("aligned_at").isNotNull())
        day = F.date_from_unix_date(F.floor(F.unix_micros("aligned_at") / (24 * HOUR_MICROS)).cast("int"))
        delta = fresh.groupBy(day.alias("day"), "cds").agg(F.count("*").alias("hits"))
        merge.add_to_snapshot(s, delta, ["day", "cds"], "hits", f"{root}/daily", batch_id, DAILY_SCHEMA)
        merge.write_batch(share_alarms(merge.batch_rows(s, f"{root}/daily", DAILY_SCHEMA, batch_id)), f"{root}/alarms", batch_id)

    _run(spark, data_dir, root, handle)
    return share_alarms(merge.latest_snapshot(spark, f"{root}/daily", DAILY_SCHEMA))


def stream_hourly_gene_hits_watermark(
    spark: SparkSession, data_dir: str, lateness: str = "2 hours", root: str | None = None
) -> DataFrame:
    """Hourly hits per gene, closing each window once the watermark passes it.

    Native Structured Streaming: duplicates are dropped within the watermark, the
    window state is kept in the checkpoint, and lines later than ``lateness`` behind
    the newest time seen are dropped. Output is append-only: a window appears once,
    final, after it closes.
    """
    from hitroll.sources.hit_lines import complete_tokens, typed_hit_columns

    root = root or _root(spark, "hourly_watermark", data_dir)
    src = stream_table(spark, data_dir, "hit_lines", HIT_LINES_SCHEMA).filter(F.col("aligned_at").isNotNull())
    typed = complete_tokens(src).select("file", "line_no", "aligned_at", *typed_hit_columns())
    counts = (
        typed.withWatermark("aligned_at", lateness)
        .dropDuplicatesWithinWatermark(["file", "line_no"])
        .groupBy(F.window("aligned_at", "1 hour"), "cds")
        .agg(F.count("*").alias("lines"))
        .select(F.col("window.start").alias("window_start"), "cds", "lines")
    )
    q = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return merge.read_all(spark, f"{root}/out", HOURLY_SCHEMA, batched=False)


def _publish(spark: SparkSession, data_dir: str, counts: DataFrame, with_kos: bool) -> None:
    """Write the gene counts, and the KO tables that follow from them, to their named tables."""
    save = lambda df, name: database.save_result(spark, df, name)
    genes = save(ops.describe_genes(counts, rollup.hsa_description(spark, data_dir)), "hsa_count")
    if with_kos:
        gene_ko = save(ops.gene_ko_table(rollup.gene_ko_list(spark, data_dir), genes), "hsa_ko")
        save(ops.ko_hit_table(gene_ko, rollup.ko_description(spark, data_dir)), "ko_hits")


def _refresh(spark: SparkSession, data_dir: str, root: str, with_kos: bool) -> None:
    """Merge arriving lines into the gene counts and publish the named tables after every batch."""
    count_step = _count_handler(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_step(batch, batch_id)
        s = batch.sparkSession
        _publish(s, data_dir, merge.batch_rows(s, f"{root}/gene_counts", COUNTS_SCHEMA, batch_id), with_kos)

    _run(spark, data_dir, root, handle)
    # A run without new lines still leaves the tables as the last batch had them.
    _publish(spark, data_dir, merge.latest_snapshot(spark, f"{root}/gene_counts", COUNTS_SCHEMA), with_kos)


def upsert_gene_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge each arriving batch into table hsa_count by cds instead of rebuilding it.

    Lines already merged are skipped, so re-applying a batch changes nothing; the
    description is attached from the gene list as in the full rebuild.
    """
    _refresh(spark, data_dir, root or _root(spark, "upsert", data_dir), with_kos=False)
    return spark.table(f"{database.DEFAULT_DATABASE}.hsa_count")


def incremental_ko_hits_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh tables hsa_count, hsa_ko and ko_hits after every arriving batch.

    The line work is incremental (each line is parsed and counted once); hsa_ko and
    ko_hits are catalog-sized and are recomputed from the updated gene counts.
    """
    _refresh(spark, data_dir, root or _root(spark, "ko_refresh", data_dir), with_kos=True)
    return spark.table(f"{database.DEFAULT_DATABASE}.ko_hits")
