"""Letters that aligned reads show of a gene, against a plain loop over the alignments."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from hitroll.operators import variants
from hitroll.sources.fasta import read_fasta, write_fasta
from hitroll.sources.files import read_text_lines
from tests.bruteforce import reverse_complement
from tests.conftest import rows_of

CODONS = dict(zip(map("".join, product("TCAG", repeat=3)), "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"))


@pytest.fixture(scope="module")
def sample():
    """Genes, reads and alignments on both strands, with substitutions, N on both sides and places of equal counts."""
    rng = random.Random(8)
    genes = {f"g{i}": "".join(rng.choices("ACGTN", [9, 9, 9, 9, 1], k=n)) for i, n in enumerate([40, 41, 90, 3, 60])}
    reads, found = {}, []
    for i in range(160):
        gene = rng.choice(["g0", "g0", "g0", "g1", "g2", "g3"])
        a = rng.randrange(len(genes[gene]))
        b = rng.randrange(a, min(len(genes[gene]), a + 30))
        shown = "".join(c if rng.random() < 0.8 else rng.choice("ACGTN") for c in genes[gene][a : b + 1])
        before, after = "".join(rng.choices("ACGT", k=3)), "".join(rng.choices("ACGT", k=rng.randrange(4)))
        s, e = len(before) + 1, len(before) + len(shown)
        seq = before + shown + after
        if rng.random() < 0.5:
            seq, s, e = reverse_complement(seq), len(seq) - s + 1, len(seq) - e + 1
        reads[f"r{i}"] = seq
        found.append((gene, f"r{i}", a + 1, b + 1, s, e))
    found.append(found[0])
    return genes, reads, found


def _shown(sample):
    """For each gene and position the letters that its alignments show."""
    genes, reads, found = sample
    shown = defaultdict(Counter)
    for gene, read, a, b, s, e in found:
        part = reads[read][s - 1 : e] if s <= e else reverse_complement(reads[read][e - 1 : s])
        for i, letter in enumerate(part):
            shown[gene, a + i][letter] += 1
    return shown


def _frames(spark, sample):
    genes, reads, found = sample
    seqs = lambda d: spark.createDataFrame(list(d.items()), "id string, seq string")
    return spark.createDataFrame(found, "cds string, subject string, q_start int, q_end int, s_start int, s_end int"), seqs(genes), seqs(reads)


def test_substitutions(spark, sample):
    want = []
    for (gene, at), letters in _shown(sample).items():
        seq = sample[0][gene]
        ref, first = seq[at - 1], (at - 1) // 3 * 3
        depth = sum(letters[c] for c in "ACGT")
        for alt in set(letters) & set("ACGT") - {ref}:
            if ref != "N":
                codon = seq[first : first + 3]
                other = codon[: at - 1 - first] + alt + codon[at - first :]
                want.append((gene, at, ref, alt, letters[alt], depth, CODONS.get(codon), CODONS.get(other)))
    assert len(want) > 50
    assert rows_of(variants.substitutions(*_frames(spark, sample))) == rows_of(spark.createDataFrame(want, "a string, b int, c string, d string, e int, f int, g string, h string"))


def test_coding_sequences(spark, sample):
    genes, shown = sample[0], _shown(sample)
    want = {}
    for gene in {g for g, _ in shown}:
        seq, covered = list(genes[gene]), 0
        for at in range(1, len(seq) + 1):
            bases = {c: n for c, n in shown[gene, at].items() if c in "ACGT"}
            covered += bool(bases)
            if bases:
                most = {c for c, n in bases.items() if n == max(bases.values())}
                seq[at - 1] = seq[at - 1] if seq[at - 1] in most else min(most)
        seq = "".join(seq)
        protein = "".join(CODONS.get(seq[i : i + 3], "X") for i in range(0, len(seq) - 2, 3))
        want[gene] = (seq, protein, covered, sum(a != b for a, b in zip(seq, genes[gene])))
    got = {r.cds: tuple(r)[1:] for r in variants.coding_sequences_of_reads(*_frames(spark, sample)).collect()}
    assert got == want and "g4" not in got


def test_headers_and_file_names_stay_as_they_are(spark, tmp_path):
    rows = [(">g1 x", "AC"), (">g2 > y", "GT"), ("g3", ""), (">>", "A" * 70)]
    records = spark.createDataFrame(rows, "header string, seq string")
    write_fasta(records.coalesce(1), f"{tmp_path}/a.fasta")
    assert rows_of(read_fasta(spark, f"{tmp_path}/a.fasta").select("header", "seq")) == sorted(rows)
    lines = spark.createDataFrame([("007", "x"), ("1e3", "y"), ("runs/a b", "z")], "file string, value string")
    lines.write.partitionBy("file").text(f"{tmp_path}/lines")
    assert rows_of(read_text_lines(spark, f"{tmp_path}/lines").select("file", "line")) == [("007", "x"), ("1e3", "y"), ("runs/a b", "z")]


def test_rows_of_letters_carry_no_whole_sequences(spark, sample):
    genes, reads, found = sample
    frame = lambda seqs: spark.createDataFrame(list(seqs.items()), "id string, seq string")
    alignments = spark.createDataFrame(found, "cds string, subject string, q_start int, q_end int, s_start int, s_end int")
    plan = variants.differing_letters(alignments, frame(genes), frame(reads))._jdf.queryExecution().optimizedPlan().toString()
    letters, pairs = plan.split("Generate explode")
    assert "gene_seq" in pairs and "gene_seq" not in letters and "read_seq" not in letters
