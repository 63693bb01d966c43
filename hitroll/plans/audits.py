"""Audits and per-gene / per-KO analyses over the aligner lines and annotation lists.

All are aggregations over distinct lines or over the loaded tables. Per-line work
is filtered and projected before the de-duplicating shuffle; per-gene results use
partial aggregation, so a gene with a third of all lines does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitroll.functions.text import (
    CDS_WIDTH,
    DESCRIPTION_WIDTH,
    KO_WIDTH,
    PATH_KO_WIDTH,
    SUBJECT_WIDTH,
    clean_sequence,
    fit_width,
    strip_cr,
    to_evalue,
    to_identity,
    to_score,
    token,
)
from hitroll.operators import tables as ops
from hitroll.operators.chains import best_chains
from hitroll.operators.cover import greedy_cover
from hitroll.operators.discovery import discovery_curve
from hitroll.operators.fusions import joined_genes
from hitroll.operators.resample import redrawn_ranges
from hitroll.operators.stats import linear_fit
from hitroll.operators.topk import top_n_per_group
from hitroll.plans import rollup
from hitroll.plans.database import save_result
from hitroll.session import cut_lineage
from hitroll.sources.fasta import read_gene_fasta, read_read_fasta
from hitroll.sources.hit_lines import LINE_KEY, complete_tokens, distinct_lines, with_tokens
from hitroll.sources.tables import hit_lines, read_table

HOUR_SECONDS = 3600


def _folder(c: str = "file") -> F.Column:
    """A file's folder: everything before its last '/', empty when there is none."""
    return F.regexp_extract(F.col(c), r"^(.*)/[^/]*$", 1)


def _utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


# Sequences.

def gene_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """read_gene_fasta over a data folder: one clean sequence per gene."""
    return read_gene_fasta(read_table(spark, data_dir, "cds_seqs"))


def read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """read_read_fasta over a data folder: one clean sequence per read."""
    return read_read_fasta(read_table(spark, data_dir, "read_seqs"))


def sequence_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: records, empty, too short to seed, other letters, soft-masked, bases."""

    def audit(raw: DataFrame, source: str) -> DataFrame:
        clean = clean_sequence("seq")
        rows = raw.select(
            clean.alias("seq"), F.length(clean).alias("length"), F.col("seq").rlike("[a-z]").alias("lc")
        )
        return rows.agg(
            F.lit(source).alias("source"),
            F.count("*").cast("bigint").alias("records"),
            F.count(F.when(F.col("length") == 0, 1)).cast("bigint").alias("empty"),
            F.count(F.when((F.col("length") >= 1) & (F.col("length") <= 27), 1)).cast("bigint").alias("short"),
            F.count(F.when(F.col("seq").rlike("[^ACGT]"), 1)).cast("bigint").alias("other_letters"),
            F.count(F.when(F.col("lc"), 1)).cast("bigint").alias("lower_case"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bases"),
        )

    return audit(read_table(spark, data_dir, "cds_seqs"), "cds_seqs").unionByName(
        audit(read_table(spark, data_dir, "read_seqs"), "read_seqs")
    )


# Line-level audits.

def alignment_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines by kind (comment, blank, short, complete), over-long and bad-number lines."""
    t = with_tokens(hit_lines(spark, data_dir))
    complete = ~F.col("comment") & (F.col("n_tok") >= 12)
    bad = complete & (to_identity(token("toks", 3)).isNull() | to_score(token("toks", 12)).isNull())
    flags = distinct_lines(t.select(*LINE_KEY, "comment", "n_tok", bad.alias("bad")))
    nc = ~F.col("comment")
    return flags.groupBy("file").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("comment"), 1)).alias("comment"),
        F.count(F.when(nc & (F.col("n_tok") == 0), 1)).alias("blank"),
        F.count(F.when(nc & (F.col("n_tok") >= 1) & (F.col("n_tok") <= 11), 1)).alias("short"),
        F.count(F.when(nc & (F.col("n_tok") >= 12), 1)).alias("complete"),
        F.count(F.when(nc & (F.col("n_tok") > 12), 1)).alias("extra"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_numbers"),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Non-comment, non-blank lines that cannot be loaded cleanly, with a reason."""
    t = with_tokens(lines)
    reason = (
        F.when(F.col("n_tok") < 12, F.lit("short"))
        .when(to_identity(token("toks", 3)).isNull(), F.lit("bad_identity"))
        .when(to_score(token("toks", 12)).isNull(), F.lit("bad_score"))
    )
    return distinct_lines(
        t.filter(~F.col("comment") & (F.col("n_tok") > 0))
        .select(*LINE_KEY, "line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside unloadable lines in the side table quarantine_lines."""
    return save_result(spark, bad_lines(hit_lines(spark, data_dir)), "quarantine_lines")


def short_line_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first token: raw lines vs complete lines, where they differ."""
    t = with_tokens(hit_lines(spark, data_dir))
    rows = distinct_lines(
        t.filter(~F.col("comment") & (F.col("n_tok") > 0)).select(*LINE_KEY, token("toks", 1).alias("token"), "n_tok")
    )
    agg = rows.groupBy("token").agg(
        F.count("*").alias("raw_hits"), F.count(F.when(F.col("n_tok") >= 12, 1)).alias("complete_hits")
    )
    return agg.withColumn("short_lines", F.col("raw_hits") - F.col("complete_hits")).filter(F.col("short_lines") > 0)


def truncated_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut ids (cds to 15, subject to 50) that come from two or more distinct whole ids."""
    rows = distinct_lines(
        complete_tokens(hit_lines(spark, data_dir)).select(
            *LINE_KEY, token("toks", 1).alias("q"), token("toks", 2).alias("s")
        )
    )

    def kind(name: str, col: str, width: int) -> DataFrame:
        return (
            rows.groupBy(fit_width(col, width).alias("cut_id"))
            .agg(F.count_distinct(col).alias("n_ids"), F.count("*").alias("lines"))
            .filter(F.col("n_ids") >= 2)
            .select(F.lit(name).alias("kind"), "cut_id", "n_ids", "lines")
        )

    return kind("cds", "q", CDS_WIDTH).unionByName(kind("subject", "s", SUBJECT_WIDTH))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with lines delivered more than once: rows, lines, repeats, first repeated line."""
    per_line = hit_lines(spark, data_dir).groupBy(*LINE_KEY).agg(F.count("*").alias("n"))
    return (
        per_line.groupBy("file")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count("*").alias("lines"),
            F.min(F.when(F.col("n") > 1, F.col("line_no"))).alias("first_repeated"),
        )
        .withColumn("repeated", F.col("rows") - F.col("lines"))
        .filter(F.col("repeated") > 0)
        .select("file", "rows", "lines", "repeated", "first_repeated")
    )


def late_file_audit(spark: SparkSession, data_dir: str, max_lag_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Files whose earliest time is over an hour older than earlier-named files of the same folder."""
    per_file = (
        hit_lines(spark, data_dir)
        .filter(F.col("aligned_at").isNotNull())
        .groupBy("file")
        .agg(F.min("aligned_at").alias("first_at"), F.max("aligned_at").alias("last_at"))
        .withColumn("folder", _folder())
    )
    w = Window.partitionBy("folder").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    lag = (F.unix_micros("prior_max") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    return (
        per_file.withColumn("prior_max", F.max("last_at").over(w))
        .withColumn("lag_seconds", lag)
        .filter(F.col("lag_seconds") > max_lag_seconds)
        .select("folder", "file", "first_at", "lag_seconds")
    )


def _complete_lines(spark: SparkSession, data_dir: str, *cols: F.Column) -> DataFrame:
    return distinct_lines(complete_tokens(hit_lines(spark, data_dir)).select(*LINE_KEY, *cols))


def daily_hit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines and distinct genes per UTC day of alignment (NULL day for untimed lines)."""
    rows = _complete_lines(
        spark, data_dir, _utc_day("aligned_at").alias("day"), fit_width(token("toks", 1), CDS_WIDTH).alias("cds")
    )
    return rows.groupBy("day").agg(F.count("*").alias("lines"), F.count_distinct("cds").alias("genes"))


def run_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per run folder and gene."""
    rows = _complete_lines(spark, data_dir, fit_width(token("toks", 1), CDS_WIDTH).alias("cds"))
    return rows.groupBy(_folder().alias("folder"), "cds").agg(F.count("*").alias("hits"))


def gene_strand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: hits on the read's plus and minus strands, and the minus share."""
    int_re = r"^[+-]?[0-9]+$"
    s9, s10 = token("toks", 9), token("toks", 10)
    both = s9.rlike(int_re) & s10.rlike(int_re)
    a, b = s9.try_cast("bigint"), s10.try_cast("bigint")
    strand = F.when(both & a.isNotNull() & b.isNotNull(), F.when(a <= b, F.lit("+")).otherwise(F.lit("-")))
    rows = _complete_lines(
        spark, data_dir, fit_width(token("toks", 1), CDS_WIDTH).alias("cds"), strand.alias("strand")
    )
    agg = rows.groupBy("cds").agg(
        F.count(F.when(F.col("strand") == "+", 1)).alias("plus"),
        F.count(F.when(F.col("strand") == "-", 1)).alias("minus"),
    )
    total = F.col("plus") + F.col("minus")
    return agg.withColumn("minus_share", F.when(total > 0, F.col("minus") / total))


def _gene_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cds, length, pos, next_pos, depth): stretches of equal read depth of every catalog gene with hits.

    Each alignment adds +1 at its start and -1 after its end. The changes are summed
    per (gene, position), which partial aggregation bounds by the gene's length
    whatever the hit count, and a running sum over a gene's positions gives the
    depth. A gene whose alignments all lie outside it has one row without a stretch.
    """
    pos_re = r"^\+?[0-9]+$"
    rows = _complete_lines(
        spark, data_dir, token("toks", 1).alias("cds"), token("toks", 7).alias("a"), token("toks", 8).alias("b")
    ).filter(F.col("a").rlike(pos_re) & F.col("b").rlike(pos_re))
    # Positions beyond a long lie beyond every gene.
    number = lambda c: F.coalesce(F.col(c).try_cast("bigint"), F.lit(2**62))
    rows = rows.select("cds", number("a").alias("a"), number("b").alias("b")).filter("a > 0 and b > 0")
    changes = rows.select(
        "cds", F.explode(F.array(F.struct(F.least("a", "b").alias("pos"), F.lit(1).alias("d")),
                                 F.struct((F.greatest("a", "b") + 1).alias("pos"), F.lit(-1).alias("d")))).alias("c")
    ).groupBy("cds", F.col("c.pos").alias("pos")).agg(F.sum("c.d").alias("d"))
    genes = gene_sequences(spark, data_dir).select(F.col("id").alias("cds"), F.col("length").cast("bigint").alias("length"))
    inside = changes.join(genes, "cds").groupBy("cds", "length", F.least("pos", F.col("length") + 1).alias("pos")).agg(F.sum("d").alias("d"))
    w = Window.partitionBy("cds").orderBy("pos")
    return inside.select(
        "cds", "length", "pos", F.coalesce(F.lead("pos").over(w), F.col("pos")).alias("next_pos"),
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("depth"),
    )


def gene_coverage_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog gene with hits: bases covered by at least one alignment."""
    bases = F.when(F.col("depth") > 0, F.col("next_pos") - F.col("pos")).otherwise(0)
    covered = _gene_depths(spark, data_dir).groupBy("cds", "length").agg(F.sum(bases).alias("covered"))
    return covered.select(
        "cds", F.col("length").cast("int"), "covered", F.try_divide("covered", "length").alias("fraction")
    )


def gene_coverage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog gene with hits: mean and greatest read depth along its bases."""
    width = F.col("next_pos") - F.col("pos")
    depths = _gene_depths(spark, data_dir).groupBy("cds", "length").agg(
        F.sum(F.col("depth") * width).alias("total"), F.max(F.when(width > 0, F.col("depth")).otherwise(0)).alias("max_depth")
    )
    return depths.select(
        "cds", F.col("length").cast("int"), F.try_divide("total", "length").alias("mean_depth"), F.greatest("max_depth", F.lit(0)).alias("max_depth")
    )


def gene_abundance_tpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per gene corrected for gene length, scaled so that all genes sum to a million."""
    counts = _complete_lines(spark, data_dir, token("toks", 1).alias("cds")).groupBy("cds").agg(F.count("*").alias("hits"))
    genes = gene_sequences(spark, data_dir).select(F.col("id").alias("cds"), "length").join(counts, "cds", "left")
    rated = genes.select(
        "cds", F.col("length").cast("int"), F.coalesce("hits", F.lit(0)).alias("hits")
    ).withColumn("rate", F.try_divide("hits", "length"))
    tpm = F.try_divide(F.lit(1e6) * F.col("rate"), rated.agg(F.sum("rate")).scalar())
    return rated.select("cds", "length", "hits", tpm.alias("tpm"))


def best_hit_ko_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KO: reads whose best-scoring genes belong to it, each read once, and those that belong to no other KO."""
    scored = rollup.result_blast(spark, data_dir).filter("score is not null").groupBy("subject", "cds").agg(F.max("score").alias("score"))
    best = scored.groupBy("subject").agg(F.max("score").alias("score"))
    genes = scored.join(best, ["subject", "score"]).select("subject", "cds")
    kos = rollup.gene_ko_list(spark, data_dir).select("cds", "ko").distinct()
    read_kos = genes.join(kos, "cds").groupBy("subject").agg(F.collect_set("ko").alias("kos"))
    return read_kos.select(F.explode("kos").alias("ko"), (F.size("kos") == 1).cast("bigint").alias("sole")).groupBy("ko").agg(
        F.count("*").alias("reads"), F.sum("sole").alias("sole_reads")
    )


def chained_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and read the best series of alignments that follow each other, so that a read split by gaps counts once."""
    places = {"q_start": 7, "q_end": 8, "s_start": 9, "s_end": 10}
    number = {name: F.when(token("toks", n).rlike(r"^\+?[0-9]+$"), token("toks", n).try_cast("bigint")).alias(name) for name, n in places.items()}
    lines = _complete_lines(
        spark, data_dir, token("toks", 1).alias("cds"), token("toks", 2).alias("subject"), *number.values(), to_score(token("toks", 12)).alias("score")
    )
    return best_chains(lines.filter(" and ".join(f"{name} > 0" for name in places)).filter("score is not null"))


def gene_fusion_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of genes joined in the tumour: reads of which one part aligns to one gene and a separate part to another."""
    number = {name: F.when(token("toks", n).rlike(r"^\+?[0-9]+$"), token("toks", n).try_cast("bigint")).alias(name) for name, n in (("s_start", 9), ("s_end", 10))}
    # Repeated lines change nothing here, so they needn't be found.
    lines = complete_tokens(hit_lines(spark, data_dir)).select(token("toks", 1).alias("cds"), token("toks", 2).alias("subject"), *number.values())
    return joined_genes(lines.filter("s_start > 0 and s_end > 0"))


def ko_hit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KO its hits and the range in which they would be in 95 of 100 cases if the reads were drawn anew."""
    hits = rollup.result_blast(spark, data_dir).groupBy("subject", "cds").agg(F.count("*").alias("hits"))
    reads = hits.join(rollup.gene_ko_list(spark, data_dir).select("cds", "ko"), "cds").groupBy("ko", "subject").agg(F.sum("hits").alias("weight"))
    weights = reads.groupBy(F.col("ko").alias("name"), "weight").agg(F.count("*").alias("reads"))
    return redrawn_ranges(weights).select(F.col("name").alias("ko"), F.col("total").alias("total_hits"), "low", "high")


# Hit-table analyses.

def gene_discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes and KOs that 5, 10, ... 100 percent of the hits would find on average: does more sequencing still pay?"""
    genes = cut_lineage(rollup.hit_genes(spark, data_dir).groupBy("cds").agg(F.count("*").alias("rows")))
    pairs = rollup.gene_ko_list(spark, data_dir).filter("ko is not null").select("cds", "ko").distinct()
    kos = genes.join(pairs, "cds").groupBy("ko").agg(F.sum("rows").alias("rows"))
    things = genes.select(F.lit("genes").alias("kind"), "rows").unionByName(kos.select(F.lit("kos").alias("kind"), "rows"))
    return discovery_curve(things, genes.agg(F.sum("rows")).first()[0] or 0, ["genes", "kos"])


def distinct_reads_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: hit lines and distinct reads hit."""
    return rollup.result_blast(spark, data_dir).groupBy("cds").agg(
        F.count("*").alias("hit_lines"), F.count_distinct("subject").alias("distinct_reads")
    )


def multi_mapping_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads hit by two or more genes, with gene and line counts."""
    return (
        rollup.result_blast(spark, data_dir)
        .groupBy("subject")
        .agg(F.count_distinct("cds").alias("n_genes"), F.count("*").alias("n_lines"))
        .filter(F.col("n_genes") >= 2)
    )


def gene_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: hits, identity range and mean, best score, best readable E-value."""
    ev = to_evalue("evalue")
    ev = F.when(~F.isnan(ev), ev)
    return rollup.result_blast(spark, data_dir).groupBy("cds").agg(
        F.count("*").alias("hits"),
        F.min("identity").alias("min_identity"),
        # Identities carry two decimals: their decimal sum is exact whatever the
        # order rows are added in, and one division gives a correctly rounded mean.
        F.try_divide(
            F.sum(F.col("identity").cast("decimal(7,2)")).cast("double"), F.count("identity").cast("double")
        ).alias("avg_identity"),
        F.max("score").alias("max_score"),
        F.min(ev).alias("best_evalue"),
    )


def genes_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog genes (ids cut to 15) with no hit, with their sequence length."""
    genes = gene_sequences(spark, data_dir).groupBy(fit_width("id", CDS_WIDTH).alias("cds")).agg(
        F.max("length").alias("length")
    )
    hit_genes = ops.gene_hit_counts(rollup.result_blast(spark, data_dir)).select("cds")
    return genes.join(hit_genes, "cds", "left_anti").select("cds", F.col("length").cast("int"))


def kos_without_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """KOs with hits that no pathway row names."""
    return rollup.ko_hits(spark, data_dir).join(rollup.komap(spark, data_dir).select("ko"), "ko", "left_anti")


def multi_ko_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes with hits in two or more KOs, and how often their hits are counted."""
    return (
        rollup.hsa_ko(spark, data_dir)
        .groupBy("cds")
        .agg(F.count_distinct("ko").alias("n_kos"), F.count("*").alias("n_rows"), F.max("hits").alias("hits"))
        .filter(F.col("n_kos") >= 2)
        .withColumn("counted_hits", F.col("hits") * F.col("n_rows"))
    )


def top_genes_per_ko(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each KO, its three genes with the most hits (ties by cds)."""
    genes = rollup.hsa_ko(spark, data_dir).select("ko", "cds", "hits").distinct()
    ranked = top_n_per_group(genes, ["ko"], [F.desc("hits"), F.asc("cds")], n)
    return ranked.select("ko", F.col("rank").cast("int"), "cds", "hits")


def pathway_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathway: KOs with hits, distinct genes and hits, each KO once per pathway."""
    kmap = rollup.komap(spark, data_dir)
    gene_kos = rollup.hsa_ko(spark, data_dir)
    kos = ops.ko_totals(gene_kos).select("ko", "total_hits")
    path_kos = kmap.select("path", "ko").distinct().join(kos, "ko")
    totals = path_kos.groupBy("path").agg(
        F.count("*").alias("n_kos"), F.sum("total_hits").cast("bigint").alias("total_hits")
    )
    genes = (
        path_kos.select("path", "ko")
        .join(gene_kos.select("ko", "cds"), "ko")
        .groupBy("path")
        .agg(F.count_distinct("cds").alias("n_genes"))
    )
    descs = kmap.groupBy("path").agg(F.min("path_desc").alias("path_desc"))
    return (
        totals.join(genes, "path", "left")
        .join(descs, "path", "left")
        .select("path", "n_kos", F.coalesce("n_genes", F.lit(0)).alias("n_genes"), "total_hits", "path_desc")
    )


def minimal_pathway_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Few pathways that together explain every KO with hits and a pathway, in the order of their choice."""
    kmap = rollup.komap(spark, data_dir)
    hit = rollup.hsa_ko(spark, data_dir).select("ko").distinct()
    names = kmap.groupBy("path").agg(F.min("path_desc").alias("path_desc"))
    chosen = greedy_cover(kmap.select("path", "ko").join(hit, "ko", "left_semi"), "path", "ko")
    return chosen.join(names, "path").select(
        "step", "path", F.col("new_items").alias("new_kos"), F.col("n_items").alias("n_kos"), "path_desc"
    )


def ko_hits_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of total_hits on total_cds across KOs."""
    return linear_fit(rollup.ko_hits(spark, data_dir), "total_cds", "total_hits")


# Annotation list checks.

def ko_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """KO ids listed more than once, with the row the load keeps."""
    d = read_table(spark, data_dir, "ko_desc").select(
        fit_width("ko", KO_WIDTH).alias("ko"), "line_no", fit_width(strip_cr("description"), DESCRIPTION_WIDTH).alias("d")
    )
    return (
        d.groupBy("ko")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("d").alias("n_distinct"),
            F.min(F.struct("line_no", "d")).alias("w"),
        )
        .filter(F.col("n_rows") >= 2)
        .select("ko", "n_rows", "n_distinct", F.col("w.line_no").alias("kept_line_no"), F.col("w.d").alias("kept"))
    )


def gene_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes with several distinct descriptions, and the one the gene hit table takes."""
    d = read_table(spark, data_dir, "gene_desc").select(
        fit_width("cds", CDS_WIDTH).alias("cds"), fit_width(strip_cr("description"), DESCRIPTION_WIDTH).alias("d")
    )
    return (
        d.groupBy("cds")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("d").alias("n_distinct"), F.min("d").alias("chosen"))
        .filter(F.col("n_distinct") >= 2)
    )


def annotation_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of annotation rows whose ids lead nowhere."""
    catalog = read_table(spark, data_dir, "cds_seqs").select(fit_width("cds", CDS_WIDTH).alias("cds")).distinct()
    gdesc = read_table(spark, data_dir, "gene_desc").select(fit_width("cds", CDS_WIDTH).alias("cds"))
    gko = read_table(spark, data_dir, "gene_ko").select(
        fit_width("cds", CDS_WIDTH).alias("cds"), fit_width(strip_cr("ko"), KO_WIDTH).alias("ko")
    )
    kdesc = read_table(spark, data_dir, "ko_desc").select(fit_width("ko", KO_WIDTH).alias("ko")).distinct()
    kpath = read_table(spark, data_dir, "ko_paths").select(fit_width("ko", PATH_KO_WIDTH).alias("ko"))

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").cast("bigint").alias("rows")).select(F.lit(name).alias("check"), "rows")

    return (
        count("gene_desc_unknown_gene", gdesc.join(catalog, "cds", "left_anti"))
        .unionByName(count("gene_ko_unknown_gene", gko.join(catalog, "cds", "left_anti")))
        .unionByName(count("gene_ko_undescribed_ko", gko.join(kdesc, "ko", "left_anti")))
        .unionByName(count("pathway_ko_without_gene", kpath.join(gko.select("ko").distinct(), "ko", "left_anti")))
    )


# Pathway membership and run comparison.

def gene_pathway_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene with hits and pathway: the KOs linking them, the gene's hits and the pathway name.

    Columns: cds, path, n_kos (distinct KOs of the gene in that pathway), hits,
    path_desc (smallest non-null name of the pathway). A gene reaching a pathway
    through several KOs appears once for it.
    """
    kmap = rollup.komap(spark, data_dir)
    gene_kos = rollup.hsa_ko(spark, data_dir).select("cds", "ko", "hits").distinct()
    links = gene_kos.join(kmap.select("ko", "path").distinct(), "ko")
    names = kmap.groupBy("path").agg(F.min("path_desc").alias("path_desc"))
    return (
        links.groupBy("cds", "path")
        .agg(F.count_distinct("ko").alias("n_kos"), F.max("hits").alias("hits"))
        .join(names, "path", "left")
        .select("cds", "path", "n_kos", "hits", "path_desc")
    )


def run_gene_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run folder and gene: the gene's share of the folder's hits against its overall share.

    drift = folder_share - overall_share; large values flag genes a run over- or
    under-represents. Folder and gene totals are small aggregates joined back; the
    grand total is one scalar. The per-(folder, gene) counts are stored once so
    the three uses read them instead of re-parsing lines.
    """
    from hitroll.session import cut_lineage

    counts = cut_lineage(run_gene_counts(spark, data_dir))
    folder_tot = counts.groupBy("folder").agg(F.sum("hits").alias("folder_hits"))
    gene_tot = counts.groupBy("cds").agg(F.sum("hits").alias("gene_hits"))
    total = float(counts.agg(F.sum("hits")).first()[0] or 0)
    shares = counts.join(folder_tot, "folder").join(gene_tot, "cds")
    overall = F.col("gene_hits") / F.lit(total if total else 1.0)
    return shares.select(
        "folder", "cds", "hits",
        (F.col("hits") / F.col("folder_hits")).alias("folder_share"),
        overall.alias("overall_share"),
        (F.col("hits") / F.col("folder_hits") - overall).alias("drift"),
    )


def pathway_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathway: observed hits of its genes against the hits expected from its size.

    A pathway's genes are the hit genes assigned to any of its KOs, each counted
    once. observed = their summed hits; expected = all hits x (pathway genes / all
    hit genes); log2_ratio = log2(observed / expected). Positive values mark
    pathways whose genes draw more reads than their share of genes.
    """
    genes = cut_lineage(rollup.hsa_count(spark, data_dir).select("cds", "hits"))
    totals = genes.agg(F.count("*").alias("g"), F.sum("hits").alias("h")).first()
    n_genes, all_hits = int(totals["g"] or 0), float(totals["h"] or 0)
    members = (
        ops.gene_ko_table(rollup.gene_ko_list(spark, data_dir), genes).select("cds", "ko", "hits")
        .join(rollup.komap(spark, data_dir).select("ko", "path"), "ko")
        .select("path", "cds", "hits")
        .distinct()
    )
    per_path = members.groupBy("path").agg(
        F.count("*").alias("n_genes"), F.sum("hits").cast("bigint").alias("observed")
    )
    expected = F.lit(all_hits) * F.col("n_genes") / F.lit(n_genes if n_genes else 1)
    return per_path.select(
        "path", "n_genes", "observed", expected.alias("expected"),
        F.log2(F.col("observed") / expected).alias("log2_ratio"),
    )
