"""Pairs of genes that reads join: one part of the read aligns to one gene, a separate part to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.session import cut_lineage


def joined_genes(alignments: DataFrame) -> DataFrame:
    """(upstream, downstream, reads, unexplained_reads) for rows of (cds, subject, s_start, s_end).

    An alignment covers the read between its two positions and is on the minus strand if
    s_start > s_end. Two genes are joined by alignments on one strand without a common position;
    upstream is the one that comes first in the strand's direction. ``unexplained_reads`` are
    those where no single alignment, of any gene or strand, overlaps both parts.

    Alignments are not compared with each other. Of each gene on a read only the first end and
    the last start count: if any two parts of two genes are separate, these are. Whether one
    alignment overlaps both follows from how far those that begin before the first end reach.
    """
    ends = F.least("s_start", "s_end").alias("from"), F.greatest("s_start", "s_end").alias("to")
    lines = alignments.select("subject", "cds", (F.col("s_start") > F.col("s_end")).alias("minus"), *ends)
    # One row for each place where alignments of a gene begin, however many there are.
    places = cut_lineage(lines.groupBy("subject", "cds", "minus", "from").agg(F.min("to").alias("first_end"), F.max("to").alias("last_end")))
    genes = places.groupBy("subject", "cds", "minus").agg(F.min("first_end").alias("end"), F.max("from").alias("start"))
    begun = places.groupBy("subject", F.col("from").alias("at")).agg(F.max("last_end").alias("reach"))
    asked = genes.select("subject", F.col("end").alias("at"), F.lit(None).cast("long").alias("reach")).distinct()
    # Rows at the same position belong to one range, so those that begin there count.
    so_far = Window.partitionBy("subject").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reach = begun.unionByName(asked).withColumn("so_far", F.max("reach").over(so_far)).filter("reach is null")
    first = genes.join(reach.select("subject", F.col("at").alias("end"), F.col("so_far").alias("reach")), ["subject", "end"])
    a, b = first.select("subject", "minus", "cds", "end", "reach").alias("a"), genes.alias("b")
    pairs = a.join(b, F.expr("a.subject = b.subject and a.minus = b.minus and a.cds != b.cds and a.end < b.start"))
    order = lambda one, other: F.when(F.col("a.minus"), F.col(other)).otherwise(F.col(one))
    reads = pairs.groupBy("a.subject", order("a.cds", "b.cds").alias("upstream"), order("b.cds", "a.cds").alias("downstream")).agg(
        F.max((F.col("a.reach") < F.col("b.start")).cast("long")).alias("unexplained")
    )
    return reads.groupBy("upstream", "downstream").agg(F.count("*").alias("reads"), F.sum("unexplained").alias("unexplained_reads"))
