"""What aligned reads show of a gene: single differing bases, and the gene as the reads have it.

Nearly all letters of an alignment equal the gene's, so only the others become rows. How
many alignments cover a place follows from where they start and end: a running sum over
at most one row for each base of the gene, however many reads it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitroll.functions.text import amino_acid, is_base, reverse_complement


def differing_letters(alignments: DataFrame, genes: DataFrame, reads: DataFrame) -> DataFrame:
    """(cds, position, ref, alt) for each letter of an ungapped alignment that isn't the gene's or no A, C, G or T.

    ``alt`` is in the gene's direction; ``genes`` and ``reads`` have clean sequences by ``id``.
    """
    length = F.col("q_end") - F.col("q_start") + 1
    read = F.substring("read_seq", F.least("s_start", "s_end"), length)
    pairs = (
        alignments.select("cds", "subject", "q_start", "q_end", "s_start", "s_end")
        .join(reads.select(F.col("id").alias("subject"), F.col("seq").alias("read_seq")), "subject")
        .join(genes.select(F.col("id").alias("cds"), F.col("seq").alias("gene_seq")), "cds")
        .select(
            "cds", "q_start", F.substring("gene_seq", F.col("q_start"), length).alias("gene"),
            F.when(F.col("s_start") > F.col("s_end"), reverse_complement(read)).otherwise(read).alias("read"),
        )
        # Cut before letters become rows, so that these don't carry whole genes. Most alignments differ nowhere.
        .filter((F.col("gene") != F.col("read")) | F.col("read").rlike("[^ACGT]"))
        .select("cds", "q_start", "gene", "read", F.explode(F.sequence(F.lit(0), F.length("gene") - 1)).alias("at"))
        .select(
            "cds", (F.col("q_start") + F.col("at")).alias("position"),
            F.substring("gene", F.col("at") + 1, F.lit(1)).alias("ref"), F.substring("read", F.col("at") + 1, F.lit(1)).alias("alt"),
        )
    )
    return pairs.filter((F.col("ref") != F.col("alt")) | ~is_base("alt"))


def covering_alignments(alignments: DataFrame, sites: DataFrame) -> DataFrame:
    """(cds, position, covering, width, site) in steps: how many alignments cover a position and the ``width`` - 1 after it.

    Each position of ``sites`` (cds, position) is a step of its own start, marked ``site``.
    """
    step = lambda df, at, by, site: df.select("cds", at.alias("position"), F.lit(by).alias("by"), F.lit(site).alias("site"))
    changes = (
        step(alignments, F.col("q_start"), 1, False)
        .unionByName(step(alignments, F.col("q_end") + 1, -1, False))
        .unionByName(step(sites, F.col("position"), 0, True))
        .groupBy("cds", "position").agg(F.sum("by").alias("by"), F.max("site").alias("site"))
    )
    along = Window.partitionBy("cds").orderBy("position")
    width = F.coalesce(F.lead("position").over(along) - F.col("position"), F.lit(0))
    return changes.select("cds", "position", F.sum("by").over(along).alias("covering"), width.alias("width"), "site")


def substitutions(alignments: DataFrame, genes: DataFrame, reads: DataFrame) -> DataFrame:
    """One row for each gene, position and base seen there instead of the gene's.

    (cds, position, ref, alt, alt_count, depth, ref_aa, alt_aa): ``depth`` counts alignments
    that have a base where the gene has one. ``alt_aa`` is the amino acid with only this base
    changed; both are null if the codon isn't three bases.
    """
    seen = differing_letters(alignments, genes, reads)
    bases = is_base("ref") & is_base("alt")
    counts = seen.groupBy("cds", "position", "ref", "alt").agg(F.count("*").alias("n"))
    sites = counts.groupBy("cds", "position").agg(
        F.collect_list(F.when(bases, F.struct("ref", "alt", "n"))).alias("found"), F.coalesce(F.sum(F.when(~bases, F.col("n"))), F.lit(0)).alias("unread")
    ).filter(F.size("found") > 0)
    covering = covering_alignments(alignments, sites.select("cds", "position")).filter("site").select("cds", "position", "covering")
    codon_start = F.col("position") - (F.col("position") - 1) % 3
    place = F.col("position") - codon_start
    codon = F.substring("seq", codon_start, F.lit(3))
    changed = F.concat(F.substring("codon", F.lit(1), place), "alt", F.substring("codon", place + 2, F.lit(3)))
    return (
        sites.join(covering, ["cds", "position"]).join(genes.select(F.col("id").alias("cds"), "seq"), "cds")
        .select("cds", "position", (F.col("covering") - F.col("unread")).alias("depth"), codon.alias("codon"), F.inline("found"))
        .select("cds", F.col("position").cast("int"), "ref", "alt", F.col("n").alias("alt_count"), "depth", amino_acid("codon").alias("ref_aa"), amino_acid(changed).alias("alt_aa"))
    )


def _edited(seq: Column, edits: Column) -> Column:
    """``seq`` with the letters of ``edits``, an array of (position, letter) in order."""
    after = lambda i: F.coalesce(F.get(edits, i)["position"], F.lit(0))
    piece = lambda e, i: F.concat(F.substring(seq, after(i - 1) + 1, e["position"] - after(i - 1) - 1), e["letter"])
    return F.concat(F.array_join(F.transform(edits, piece), ""), F.substring(seq, after(F.size(edits) - 1) + 1, F.length(seq)))


def translated(seq: Column | str) -> Column:
    """The protein of a coding sequence: * for stops, X for codons with other letters, no incomplete codon."""
    return F.array_join(F.transform(F.regexp_extract_all(seq, F.lit("..."), F.lit(0)), lambda c: F.coalesce(amino_acid(c), F.lit("X"))), "")


def coding_sequences_of_reads(alignments: DataFrame, genes: DataFrame, reads: DataFrame) -> DataFrame:
    """(cds, seq, protein, covered, changed) of every gene with an alignment, as most reads have it.

    Each position takes the base that most alignments show; of equally frequent ones the gene's
    own, else the first by alphabet. ``covered`` positions are shown as a base by any read.
    """
    seen = differing_letters(alignments, genes, reads).groupBy("cds", "position", "ref", "alt").agg(F.count("*").alias("n"))
    base = is_base("alt")
    best = F.min(F.when(base, F.struct((-F.col("n")).alias("less"), F.col("alt").alias("letter"))))
    sites = seen.groupBy("cds", "position").agg(
        F.first(is_base("ref")).alias("has_own"), best.alias("best"),
        F.coalesce(F.sum(F.when(base, F.col("n"))), F.lit(0)).alias("others"), F.coalesce(F.sum(F.when(~base, F.col("n"))), F.lit(0)).alias("unread"),
    )
    steps = covering_alignments(alignments, sites.select("cds", "position"))
    # Where the gene has no base, no read can show its letter.
    own = F.when(F.col("has_own"), F.col("covering") - F.col("unread") - F.col("others")).otherwise(0)
    change = F.when(-F.col("best.less") > own, F.struct("position", "best.letter"))
    genes_seen = (
        steps.join(sites, ["cds", "position"], "left").groupBy("cds").agg(
            F.sum(F.when(F.col("covering") > 0, F.col("width")).otherwise(0)).alias("reached"),
            F.count_if(F.col("covering") == F.col("unread")).alias("unread"),
            F.array_sort(F.collect_list(change)).alias("edits"),
        )
    )
    return (
        genes_seen.join(genes.select(F.col("id").alias("cds"), F.col("seq").alias("own")), "cds")
        .select("cds", _edited(F.col("own"), F.col("edits")).alias("seq"), (F.col("reached") - F.col("unread")).cast("int").alias("covered"), F.size("edits").alias("changed"))
        .select("cds", "seq", translated("seq").alias("protein"), "covered", "changed")
    )
