"""The distributed similarity join against a direct aligner, on planted and real reads."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from hitroll.plans.audits import gene_sequences, read_sequences
from tests.bruteforce import reverse_complement


def _seqs(spark, rows):
    return spark.createDataFrame(rows, "id string, header string, seq string").withColumn(
        "length", F.length("seq").cast("int")
    )


def test_gapped_join_finds_indels_with_full_matrix_scores(spark):
    from hitroll.operators.gapped import similarity_join_gapped
    from tests.bruteforce import smith_waterman

    rnd = random.Random(5)
    gene = "".join(rnd.choice("ACGT") for _ in range(300))
    reads = {
        "insertion": gene[100:150] + "T" + gene[150:199],
        "deletion": gene[20:70] + gene[71:121],
        "exact_minus": reverse_complement(gene[180:280]),
        "short": gene[0:27],
    }
    got = {r.subject: r for r in similarity_join_gapped(
        _seqs(spark, [("g1", "g1", gene)]), _seqs(spark, [(k, k, v) for k, v in reads.items()])).collect()}
    assert set(got) == {"insertion", "deletion", "exact_minus"}
    assert got["insertion"].gap_opens == 1 and got["deletion"].gap_opens == 1
    assert (got["exact_minus"].s_start, got["exact_minus"].s_end) == (100, 1)
    for name in ("insertion", "deletion"):
        assert got[name].raw_score == smith_waterman(gene, reads[name]) // 2
        assert got[name].identity >= 97.0
    assert (got["deletion"].q_start, got["deletion"].q_end) == (21, 121)


def test_gapped_plans_agree(spark, odd_dir):
    from hitroll.operators.gapped import gapped_alignments

    genes, reads = gene_sequences(spark, odd_dir), read_sequences(spark, odd_dir)
    local = sorted(tuple(r) for r in gapped_alignments(genes, reads, broadcast_catalog=True).collect())
    shuffled = sorted(tuple(r) for r in gapped_alignments(genes, reads, broadcast_catalog=False).collect())
    assert local == shuffled and len(local) > 0


def test_gapped_output_has_no_contained_alignments(spark, sf_small):
    from hitroll.operators.gapped import similarity_join_gapped

    rows = similarity_join_gapped(gene_sequences(spark, sf_small), read_sequences(spark, sf_small)).collect()
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r.cds, r.subject, r.s_start <= r.s_end), []).append(r)
    for group in by_pair.values():
        for a in group:
            for b in group:
                if a is b:
                    continue
                a_s, b_s = sorted((a.s_start, a.s_end)), sorted((b.s_start, b.s_end))
                inside = b.q_start <= a.q_start and a.q_end <= b.q_end and b_s[0] <= a_s[0] and a_s[1] <= b_s[1]
                assert not (inside and b.raw_score >= a.raw_score and (a.q_start, a.q_end, a_s) != (b.q_start, b.q_end, b_s))
    assert len(rows) == len({tuple(r) for r in rows})


def test_gapped_plans_need_an_identical_word(spark):
    from hitroll.operators.gapped import gapped_alignments

    rng = random.Random(5)
    gene = "".join(rng.choice("ACGT") for _ in range(400))
    other = {"A": "C", "C": "G", "G": "T", "T": "A"}
    reads = []
    for at in range(13):
        piece = list(gene[100 + at : 200 + at])
        for i in (25, 50, 75):  # no run of identical letters is longer than 25
            piece[i] = other[piece[i]]
        reads.append((f"r{at}", "", "".join(piece)))
    reads.append(("whole", "", gene[50:150]))
    for broadcast in (True, False):
        found = gapped_alignments(_seqs(spark, [("g", "", gene)]), _seqs(spark, reads), broadcast_catalog=broadcast)
        assert {r.subject for r in found.collect()} == {"whole"}


def test_pairs_aligned_together_score_as_alone():
    from hitroll.operators.gapped import _local_alignments
    from tests.bruteforce import smith_waterman

    rng = random.Random(6)
    windows, reads = [], []
    for n in range(80):
        window = "".join(rng.choices("ACGTN" if n % 3 else "AC", k=rng.randrange(1, 60)))
        read = list(window[rng.randrange(len(window)) :])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(read))
            read[at : at + rng.randrange(2)] = rng.choices("ACGTN", k=rng.randrange(1, 3))
        windows.append(window)
        reads.append("".join(read))
    found = _local_alignments(windows, reads)
    assert found[:, 0].tolist() == [smith_waterman(w, r) for w, r in zip(windows, reads)]
    alone = [_local_alignments([w], [r])[0].tolist() for w, r in zip(windows, reads)]
    scored = found[:, 0] > 0
    assert [a for a, s in zip(alone, scored) if s] == found[scored].tolist()
