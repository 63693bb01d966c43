"""Exact places of short reads in a gene catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.functions.text import reverse_complement

#: Reads with at least this many letters are found by the seeds of the aligner.
SEEDED = 28
#: Letters by which reads are looked up; the longest that fits a read is used.
KEYS = (1, 2, 4, 8, 16)


def short_read_places(genes: DataFrame, reads: DataFrame) -> DataFrame:
    """(read_id, cds, strand, q_start): every place where a read of 1 to 27 letters stands in a gene unchanged.

    Only reads of A, C, G and T take part; '-' is the place of the reverse complement. Equal
    reads are looked up once. A read's first letters are the key that joins it to places of
    the catalog, and the letters after them are compared there.
    """
    usable = reads.filter(F.col("length").between(1, SEEDED - 1) & (F.length(F.translate("seq", "ACGT", "")) == 0))
    both = usable.select("id", F.inline(F.array(
        F.struct(F.lit("+").alias("strand"), F.col("seq").alias("text")), F.struct(F.lit("-").alias("strand"), reverse_complement("seq").alias("text"))
    )))
    key_length = F.array_max(F.filter(F.array(*map(F.lit, KEYS)), lambda k: k <= F.length("text")))
    asked = both.select("text").distinct().withColumn("letters", key_length)
    keyed = asked.select("text", "letters", F.substring("text", F.lit(1), F.col("letters")).alias("key"))
    used = [r.letters for r in keyed.select("letters").distinct().collect()]  # five at most
    windows = genes.filter("length > 0").select(F.col("id").alias("cds"), "seq", F.explode(F.sequence(F.lit(1), "length")).alias("q_start")).select(
        "cds", "q_start", F.substring("seq", F.col("q_start"), F.lit(SEEDED - 1)).alias("window")
    )
    keys = windows.select("cds", "q_start", "window", F.explode(F.array(*map(F.lit, used)).cast("array<int>")).alias("letters"))
    catalog = keys.filter(F.length("window") >= F.col("letters")).withColumn("key", F.substring("window", F.lit(1), F.col("letters")))
    found = catalog.join(keyed, ["letters", "key"]).filter(F.startswith("window", "text")).select("text", "cds", "q_start")
    return both.join(found, "text").select(F.col("id").alias("read_id"), "cds", "strand", "q_start")
