"""Gapped similarity join: local alignment with insertions and deletions.

Seeds are those of the ungapped join: diagonals on which gene and read share an
identical word of its word length. Diagonals of one (gene, read,
strand) that lie within ``BAND`` of each other are merged into one band (a window
over the diagonals of that pair only, so the group is bounded by the two sequence
lengths, never by the data size). For every band the read is aligned locally
against the gene window the band spans, padded by ``BAND`` on both sides.

Scores follow the greedy nucleotide aligner of Zhang et al. (2000) for a match
reward of 1 and mismatch penalty of 3: each gap position costs
mismatch - match/2 = 3.5. Scores are kept doubled (2, -6, -7) so the dynamic
programme stays in integers; raw_score is the doubled score halved and rounded down.

The dynamic programme runs in ``mapInPandas``: each band is one row, and the matrices
of many bands are filled together, one letter of all their reads at a time. The gap
recurrence along a matrix row is a running maximum, so there is no Python loop over
cells or bands.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.operators.align import (
    MIN_IDENTITY,
    MIN_RAW_SCORE,
    _cpu_partitions,
    bit_score,
    candidates,
    catalog_fits_broadcast,
    joined_overlaps,
    local_candidates,
    read_strands,
    total_bases,
    worded_diagonals,
)

BAND = 16
MATCH2, MISMATCH2, GAP2 = 2, -6, -7
#: Matrix cells that are held at a time, unless a single pair needs more.
CELLS = 2**22

GAPPED_SCHEMA = (
    "cds string, subject string, identity double, length int, mismatches int, gap_opens int, "
    "q_start int, q_end int, s_start int, s_end int, raw_score int, matches int"
)


def _letters(texts: list[str], other: int) -> np.ndarray:
    """One row of letter codes a text, padded at its end; all but A, C, G and T get the code ``other``."""
    width = max(map(len, texts))
    codes = np.array([t.encode("ascii", "replace") for t in texts], dtype=f"S{width}").view(np.uint8).reshape(-1, width)
    return np.where(np.isin(codes, np.frombuffer(b"ACGT", np.uint8)), codes, np.uint8(other))


def _local_alignments(gwins: list[str], reads: list[str]) -> np.ndarray:
    """Best local alignment of each read in its window, neither of them empty; all pairs are worked on at once.

    One row a pair: score2, g0, g1, r0, r1, cols, matches, mismatches, gap_opens. Coordinates are
    0-based inclusive. Ties go to the earliest end in the gene, then in the read. A score of 0 means none.
    """
    # Padding equals no letter, so no best alignment reaches it.
    g, r = _letters(gwins, 0), _letters(reads, 1)
    (pairs, m), n = g.shape, r.shape[1]
    kind = np.int16 if MATCH2 * n - GAP2 * (m + 1) < 2**15 else np.int32
    H = np.zeros((n + 1, pairs, m + 1), kind)
    t = np.zeros((pairs, m + 1), kind)
    gaps = GAP2 * np.arange(m + 1, dtype=kind)
    every = np.arange(pairs)
    best, end_i, end_j = (np.zeros(pairs, np.int64) for _ in range(3))
    for i in range(1, n + 1):
        before = H[i - 1]
        pair = (g == r[:, i - 1 : i]) * kind(MATCH2 - MISMATCH2) + kind(MISMATCH2)
        np.maximum(before[:, :-1] + pair, before[:, 1:] + kind(GAP2), out=t[:, 1:])
        np.maximum(t, 0, out=t)
        # Horizontal gaps: H[j] = max_k<=j (t[k] + GAP2 * (j - k)) = max_k(t[k] - GAP2*k) + GAP2*j.
        np.add(np.maximum.accumulate(t - gaps, axis=1), gaps, out=H[i])
        j = H[i].argmax(axis=1)
        score = H[i, every, j]
        better = (score > best) | ((score == best) & (j < end_j))
        best, end_i, end_j = np.where(better, score, best), np.where(better, i, end_i), np.where(better, j, end_j)
    i, j = end_i.copy(), end_j.copy()
    length, matches, gap_opens, last = (np.zeros(pairs, np.int64) for _ in range(4))
    k = np.flatnonzero(best > 0)
    while len(k):
        a, b = i[k], j[k]
        here = H[a, k, b]
        same = g[k, b - 1] == r[k, a - 1]
        # 0: a letter of both, 1: only of the read, 2: only of the gene.
        step = np.where(here == H[a - 1, k, b - 1] + np.where(same, MATCH2, MISMATCH2), 0, np.where(here == H[a - 1, k, b] + GAP2, 1, 2))
        matches[k] += same & (step == 0)
        gap_opens[k] += (step > 0) & (step != last[k])
        length[k] += 1
        last[k] = step
        i[k], j[k] = a - (step < 2), b - (step != 1)
        k = k[H[i[k], k, j[k]] > 0]
    # Letters that only one of the two has are the columns that advance just one of them.
    both = (end_i - i) + (end_j - j) - length
    return np.stack([best, j, end_j - 1, i, end_i - 1, length, matches, both - matches, gap_opens], axis=1)


def _align_partition(batches):
    cols = ["cds", "subject", "identity", "length", "mismatches", "gap_opens", "q_start", "q_end",
            "s_start", "s_end", "raw_score", "matches"]
    for pdf in batches:
        sizes = pd.DataFrame({"read": pdf["rseq"].str.len(), "window": pdf["gwin"].str.len()})
        # Pairs of like size stand together, so that little is padded.
        order = sizes[(sizes > 0).all(axis=1)].sort_values(["read", "window"])
        cells = ((order["read"] + 1) * (order["window"].cummax() + 1)).to_numpy()
        first = 0
        while first < len(order):
            # Sizes grow, so the last pair's matrix is the largest.
            fits = cells[first:] * np.arange(1, len(cells) - first + 1) <= CELLS
            after = first + max(1, int(fits.argmin()) if not fits.all() else len(fits))
            part = pdf.loc[order.index[first:after]]
            first = after
            found = _local_alignments(part["gwin"].tolist(), part["rseq"].tolist())
            raw, length, matches = found[:, 0] // 2, found[:, 5], found[:, 6]
            kept = (raw >= MIN_RAW_SCORE) & (100.0 * matches >= MIN_IDENTITY * length)
            part, raw = part[kept], raw[kept]
            _, g0, g1, r0, r1, length, matches, mismatches, gap_opens = found[kept].T
            plus, off, rlen = part["strand"] == "+", part["g_off"], part["rlen"]
            identity = [round(100.0 * a / b, 2) for a, b in zip(matches.tolist(), length.tolist())]
            out = (part["cds"], part["read"], identity, length, mismatches, gap_opens, off + g0 + 1, off + g1 + 1,
                   np.where(plus, r0 + 1, rlen - r0), np.where(plus, r1 + 1, rlen - r1), raw, matches)
            yield pd.DataFrame(dict(zip(cols, out)))


def band_width() -> Column:
    """Diagonals that an alignment of a read can stray: as many gaps as the identity cut-off allows, ``BAND`` at least."""
    return F.greatest(F.lit(BAND), F.ceil(F.col("rlen") * (1 - MIN_IDENTITY / 100)).cast("int"))


def bands(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals of one (cds, read, strand) that lie within a band's width of each other."""
    keys = ["cds", "read", "strand", "rlen"]
    w = Window.partitionBy(*keys).orderBy("diag")
    starts = diagonals.withColumn("new", F.coalesce((F.col("diag") - F.lag("diag").over(w)) > band_width(), F.lit(True)))
    ids = starts.withColumn("band", F.sum(F.col("new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ids.groupBy(*keys, "band").agg(F.min("diag").alias("lo"), F.max("diag").alias("hi"))


def gapped_alignments(genes: DataFrame, reads: DataFrame, broadcast_catalog: bool | None = None) -> DataFrame:
    """Gapped alignments passing identity >= 97 and raw score >= 80, plus gene length.

    The catalog is broadcast when it is measured under the limit (or when
    ``broadcast_catalog`` says so); both plans give the same alignments.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    strands = read_strands(reads)
    g = genes.select(F.col("id").alias("cds"), F.col("seq").alias("gseq"), F.col("length").alias("glen"))
    if broadcast_catalog is None:
        broadcast_catalog = catalog_fits_broadcast(genes)
    overlaps = local_candidates(genes, strands) if broadcast_catalog else joined_overlaps(candidates(genes, strands), genes, strands)
    r = strands.select("read", "strand", F.col("seq").alias("rseq"))
    j = bands(worded_diagonals(overlaps)).join(r, ["read", "strand"]).join(g, "cds")
    g_off = F.greatest(F.lit(0), F.col("lo") - band_width())
    g_end = F.least(F.col("glen"), F.col("hi") + F.col("rlen") + band_width())
    work = j.select(
        "cds", "read", "strand", "rlen", "glen", g_off.alias("g_off"),
        F.substring("gseq", g_off + 1, g_end - g_off).alias("gwin"), "rseq",
    ).repartition(_cpu_partitions(j), "read", "strand")
    aln = drop_contained(work.mapInPandas(_align_partition, GAPPED_SCHEMA).distinct())
    return aln.join(g.select("cds", "glen"), "cds")


def drop_contained(aln: DataFrame) -> DataFrame:
    """Drop an alignment whose gene and read ranges lie inside a better one of the same pair.

    Pairs are (gene, read, strand). A pair has at most one alignment per band, and
    bands are more than BAND diagonals apart, so the list each row is compared
    with is bounded by the read length, not by the data.
    """
    lo_s, hi_s = F.least("s_start", "s_end"), F.greatest("s_start", "s_end")
    me = aln.withColumn("plus", F.col("s_start") <= F.col("s_end")).withColumn("slo", lo_s).withColumn("shi", hi_s)
    w = Window.partitionBy("cds", "subject", "plus")
    peers = F.collect_list(F.struct("raw_score", "q_start", "q_end", "slo", "shi")).over(w)

    def better_container(p):
        inside = (p["q_start"] <= F.col("q_start")) & (p["q_end"] >= F.col("q_end")) & (
            p["slo"] <= F.col("slo")) & (p["shi"] >= F.col("shi"))
        larger = (p["q_end"] - p["q_start"]) + (p["shi"] - p["slo"]) > (F.col("q_end") - F.col("q_start")) + (
            F.col("shi") - F.col("slo"))
        return inside & ((p["raw_score"] > F.col("raw_score")) | ((p["raw_score"] == F.col("raw_score")) & larger))

    return (
        me.withColumn("peers", peers)
        .filter(~F.exists("peers", better_container))
        .drop("plus", "slo", "shi", "peers")
    )


def similarity_join_gapped(genes: DataFrame, reads: DataFrame) -> DataFrame:
    """Gene x read local alignments with gaps, identity >= 97 and raw score >= 80."""
    aln = gapped_alignments(genes, reads)
    bits = bit_score(F.col("raw_score"))
    total = float(total_bases(reads))
    return aln.select(
        "cds", "subject", "identity", "length", "mismatches", "gap_opens", "q_start", "q_end", "s_start", "s_end",
        "raw_score", bits.alias("bit_score"),
        (F.col("glen").cast("double") * F.lit(total) * F.pow(F.lit(2.0), -bits)).alias("evalue"),
    )
