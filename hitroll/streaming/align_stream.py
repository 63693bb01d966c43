"""Aligning reads as they stream in against the fixed gene catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitroll.operators.align import ALIGNMENT_COLUMNS, PROBE, catalog_fits_broadcast, gene_index, ungapped_alignments
from hitroll.plans.audits import gene_sequences
from hitroll.sources.fasta import read_read_fasta
from hitroll.sources.tables import stream_table
from hitroll.streaming import merge
from hitroll.streaming.jobs import _root

READ_SCHEMA = "read_id string, header string, seq string"
OUT_SCHEMA = (
    "cds string, subject string, identity double, length int, mismatches int, gap_opens int, "
    "q_start int, q_end int, s_start int, s_end int, raw_score int"
)


def stream_align_reads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Align each arriving batch of reads; alignments are appended exactly once per batch.

    The gene catalog is fixed, so its cleaned sequences are stored once under the
    job folder and measured once. A catalog that fits the broadcast limit is
    broadcast to every batch, so arriving reads are aligned where they land;
    otherwise its word index is stored once for the shuffled seed join.
    """
    root = root or _root(spark, "align_reads", data_dir, "read_seqs")
    genes_path, index_path = f"{root}/genes", f"{root}/gene_index_{PROBE}"
    if not merge.is_written(spark, genes_path):
        gene_sequences(spark, data_dir).write.mode("overwrite").parquet(genes_path)
    fits = catalog_fits_broadcast(spark.read.parquet(genes_path))
    if not fits and not merge.is_written(spark, index_path):
        gene_index(spark.read.parquet(genes_path)).write.mode("overwrite").parquet(index_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        genes = s.read.parquet(genes_path)
        index = None if fits else s.read.parquet(index_path)
        aln = ungapped_alignments(genes, read_read_fasta(batch), index, broadcast_catalog=fits)
        aln = aln.select(*ALIGNMENT_COLUMNS)
        merge.write_batch(aln, f"{root}/alignments", batch_id)

    src = stream_table(spark, data_dir, "read_seqs", READ_SCHEMA)
    q = (
        src.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return merge.read_all(spark, f"{root}/alignments", OUT_SCHEMA)
