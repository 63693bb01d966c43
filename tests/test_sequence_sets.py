"""Contigs, representatives of genes and places of short reads against plain versions on small sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hitroll.operators import clusters
from hitroll.operators.clusters import representatives
from hitroll.operators.places import short_read_places
from tests.bruteforce import reverse_complement

SEQUENCES = "id string, seq string, length int"


def _frame(spark, seqs):
    return spark.createDataFrame([(i, s, len(s)) for i, s in seqs.items()], SEQUENCES)


def _contigs(seqs, k):
    words = Counter(s[i : i + k] for seq in seqs for s in (seq, reverse_complement(seq)) for i in range(len(s) - k + 1) if set(s[i : i + k]) <= set("ACGT"))
    after = {w: [w[1:] + c for c in "ACGT" if w[1:] + c in words] for w in words}
    before = {w: [c + w[:-1] for c in "ACGT" if c + w[:-1] in words] for w in words}
    follows = {a: b[0] for a, b in after.items() if len(b) == 1 and len(before[b[0]]) == 1}
    inner, left, out = set(follows.values()), set(words), {}

    def walk(word):
        path = [word]
        while follows.get(path[-1], word) != word:
            path.append(follows[path[-1]])
        left.difference_update(path)
        return path

    paths = [walk(w) for w in sorted(words) if w not in inner]
    rings = [walk(w) for w in sorted(words) if w in left]
    first = {frozenset(p): p for p in paths + rings}
    for path in paths + rings:
        text = lambda p: p[0] + "".join(w[-1] for w in p[1:])
        other = first[frozenset(map(reverse_complement, path))]
        if text(path) <= text(other):
            out[text(path)] = sum(words[w] for w in path) / len(path)
    return out


def test_representatives(spark):
    rng = random.Random(3)
    change = lambda s, p: "".join(rng.choice("ACGT") if rng.random() < p else c for c in s)
    genes = {}
    for family in range(12):
        base = "".join(rng.choices("ACGT", k=rng.randrange(120, 500)))
        for member in range(rng.randrange(1, 9)):
            cut = rng.randrange(0, 80)
            genes[f"{rng.choice('ab')}{family}.{member}"] = change(base[cut:], rng.choice([0, 0, 0.01, 0.02, 0.03]))
    genes |= {"copy1": genes[min(genes)], "short": "ACGT", "short too": "ACGT", "none": "N" * 50, "empty": ""}
    words = {g: {s[i : i + 28] for i in range(len(s) - 27) if "N" not in s[i : i + 28]} for g, s in genes.items()}
    want, kept = {}, []
    for g in sorted(genes, key=lambda g: (-len(genes[g]), g)):
        part = lambda r: len(words[g] & words[r]) / len(words[g])
        of = next((r for r in kept if words[g] and part(r) >= 0.5), None)
        want[g] = (of or g, part(of or g) if words[g] else None)
        if of is None:
            kept.append(g)
    got = {r.id: (r.representative, r.shared) for r in representatives(_frame(spark, genes)).collect()}
    assert 12 < len(kept) < len(genes) - 10 and got == want


def test_places_of_short_reads(spark):
    rng = random.Random(4)
    genes = {"g1": "".join(rng.choices("ACGTN", [9, 9, 9, 9, 1], k=400)), "g2": "ACACACACACAC", "g3": ""}
    reads = {f"r{n}": genes["g1"][a : a + n] for n, a in ((n, rng.randrange(300)) for n in range(1, 30))}
    reads |= {"same": reads["r12"], "minus": reverse_complement(reads["r20"]), "own": "ACGT", "ac": "ACAC", "n": "ACN", "none": "", "odd": "CCCCCCCCCCCCCCCCCC"}
    want = {
        (r, g, strand, at + 1)
        for r, seq in reads.items() if 0 < len(seq) < 28 and set(seq) <= set("ACGT")
        for strand, text in (("+", seq), ("-", reverse_complement(seq)))
        for g, gene in genes.items() for at in range(len(gene)) if gene.startswith(text, at)
    }
    got = [tuple(r) for r in short_read_places(_frame(spark, genes), _frame(spark, reads)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("module, job", [(clusters, representatives)])
def test_words_are_never_collected_for_a_join(spark, monkeypatch, tmp_path, module, job):
    joins, cut_lineage = [], module.cut_lineage

    def watched(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        # The offsets of a rank are one row for each partition.
        joins.extend(line for line in plan.splitlines() if "Join" in line and "_pid" not in line)
        return cut_lineage(df)

    monkeypatch.setattr(module, "cut_lineage", watched)
    rng = random.Random(4)
    text = "".join(rng.choices("ACGT", k=200))
    # Only files have a size that Spark takes for small.
    _frame(spark, {"a": text, "b": text[:150], "c": text[100:]}).write.parquet(f"{tmp_path}/seqs")
    job(spark.read.parquet(f"{tmp_path}/seqs")).collect()
    assert joins and all("SortMergeJoin" in line for line in joins)
