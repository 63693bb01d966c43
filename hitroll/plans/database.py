"""Writing the analysis tables: per-table jobs and the full rebuild."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.operators import tables as ops
from hitroll.plans import rollup
from hitroll.session import new_run_dir, output_root
from hitroll.sources.catalog import DEFAULT_DATABASE, TABLE_ORDER, TABLE_SCHEMAS, ensure_database, reset_database, save_table
from hitroll.sources.tables import table_path


def database_location(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Folder of the analysis namespace for this application.

    Each application gets its own folder, so a rebuild only ever drops and
    replaces tables this application made, and a new application never collides
    with table folders left by an earlier one.
    """
    return f"{output_root(spark)}/warehouse/{spark.sparkContext.applicationId}/{database}.db"


def save_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write one table of the namespace, leave the others, and return a scan of it."""
    ensure_database(spark, database_location(spark))
    return save_table(df, name)


def load_blast_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hits of every distinct complete aligner line, written as result_blast."""
    return save_result(spark, rollup.result_blast(spark, data_dir), "result_blast")


def gene_hit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per gene with one description, written as hsa_count."""
    return save_result(spark, rollup.hsa_count(spark, data_dir), "hsa_count")


def load_gene_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gene description row, cut to the table widths, written as hsa_description."""
    return save_result(spark, rollup.hsa_description(spark, data_dir), "hsa_description")


def load_gene_ko_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gene-to-KO list as loaded, before hits are copied (hits = 0)."""
    return rollup.gene_ko_list(spark, data_dir)


def gene_ko_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """KO assignments of genes with hits, carrying the gene's hits, written as hsa_ko."""
    return save_result(spark, rollup.hsa_ko(spark, data_dir), "hsa_ko")


def load_ko_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """KO descriptions keyed by KO, first listed row wins, written as ko_description."""
    return save_result(spark, rollup.ko_description(spark, data_dir), "ko_description")


def ko_hit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genes and summed hits per KO with its description, written as ko_hits."""
    return save_result(spark, rollup.ko_hits(spark, data_dir), "ko_hits")


def load_ko_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """KO-to-pathway rows, replacing the KOmap table."""
    return save_result(spark, rollup.komap(spark, data_dir), "KOmap")


def annotation_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four loaded annotation lists of a data folder, by the table that each goes into."""
    return {
        "hsa_description": rollup.hsa_description(spark, data_dir),
        "hsa_ko": rollup.gene_ko_list(spark, data_dir),
        "ko_description": rollup.ko_description(spark, data_dir),
        "KOmap": rollup.komap(spark, data_dir),
    }


def write_tables(hits: DataFrame, lists: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write all seven tables in dependency order and return scans of the written tables.

    ``hits`` are typed hits and ``lists`` the loaded annotation lists. The aligner lines are
    parsed once: everything after result_blast starts from the stored table.
    """
    stored = save_table(hits, "result_blast")
    return {"result_blast": stored} | annotated_tables(ops.gene_hit_counts(stored), lists, save_table)


def annotated_tables(
    counts: DataFrame, lists: dict[str, DataFrame], save: Callable[[DataFrame, str], DataFrame]
) -> dict[str, DataFrame]:
    """Make the six tables that follow from the hits per gene and the lists, each with ``save``.

    Each is computed from those stored before it: hsa_ko from hsa_count, ko_hits from hsa_ko.
    """
    out = {"hsa_description": save(lists["hsa_description"], "hsa_description")}
    out["hsa_count"] = save(ops.describe_genes(counts, out["hsa_description"]), "hsa_count")
    out["hsa_ko"] = save(ops.gene_ko_table(lists["hsa_ko"], out["hsa_count"]), "hsa_ko")
    out["ko_description"] = save(lists["ko_description"], "ko_description")
    out["ko_hits"] = save(ops.ko_hit_table(out["hsa_ko"], out["ko_description"]), "ko_hits")
    out["KOmap"] = save(lists["KOmap"], "KOmap")
    return out


#: Table properties: the aligner lines and the lists that a table was made from, and a set of
#: tables that is complete but not yet in place. Replacing a table removes them.
HITS, LISTS, NEXT = "hitroll.hits", "hitroll.lists", "hitroll.next"


def _version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A digest of the names, sizes and times of the files that hold the tables ``names``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, name) for name in names])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "-".join(map(str, files.select("path", "length", "modificationTime").agg(F.count("*"), digest).first()))


def _versions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {HITS: _version(spark, data_dir, ["hit_lines"]), LISTS: _version(spark, data_dir, ["gene_desc", "gene_ko", "ko_desc", "ko_paths"])}


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    full = f"{DEFAULT_DATABASE}.{name}"
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()} if spark.catalog.tableExists(full) else {}


def _mark(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"ALTER TABLE {DEFAULT_DATABASE}.{name} SET TBLPROPERTIES ({listed})")


def build_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the seven tables of a data folder and mark them as made from its files."""
    versions = _versions(spark, data_dir)
    out = write_tables(rollup.result_blast(spark, data_dir), annotation_lists(spark, data_dir))
    for name in TABLE_ORDER:
        _mark(spark, name, versions)
    return out


def finish_refresh(spark: SparkSession) -> None:
    """Put a complete new set of tables in place if an earlier refresh was stopped while it did so."""
    state = _properties(spark, "result_blast")
    if not state.get(NEXT):
        return
    path, lists = state[NEXT].rsplit("#", 1)
    for name in TABLE_ORDER:
        if name != "result_blast":
            save_table(spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path}/{name}"), name)
        _mark(spark, name, {HITS: state[HITS], LISTS: lists})
    _mark(spark, "result_blast", {NEXT: ""})


def refresh_tables(spark: SparkSession, lists: dict[str, DataFrame], version: str) -> None:
    """Replace the annotation lists and all that follows from them; the saved hits stay.

    The new tables are first written beside the old ones. Then one change of a table property
    makes them the valid set. A run that stops before it leaves the old tables; after it, the
    next one that opens the tables through ``saved_tables`` puts the rest in place.
    """
    path = new_run_dir(spark, "refreshed_tables")

    def store(df: DataFrame, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{path}/{name}")
        return spark.read.schema(schema).parquet(f"{path}/{name}")

    annotated_tables(spark.table(f"{DEFAULT_DATABASE}.hsa_count").select("cds", "hits"), lists, store)
    _mark(spark, "result_blast", {NEXT: f"{path}#{version}"})
    finish_refresh(spark)


def saved_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven tables as an earlier run saved them for these input files.

    If only the annotation lists have changed since, the tables are refreshed from the saved
    hits; if the aligner lines have, or tables are missing, all are built anew.
    """
    versions = _versions(spark, data_dir)
    finish_refresh(spark)
    made = {name: _properties(spark, name) for name in TABLE_ORDER}
    same = lambda name, *keys: all(made[name].get(key) == versions[key] for key in keys)
    if not all(same(name, HITS, LISTS) for name in TABLE_ORDER):
        if same("result_blast", HITS) and same("hsa_count", HITS):
            refresh_tables(spark, annotation_lists(spark, data_dir), versions[LISTS])
        else:
            ensure_database(spark, database_location(spark))
            build_tables(spark, data_dir)
    return {name: spark.table(f"{DEFAULT_DATABASE}.{name}") for name in TABLE_ORDER}


def refresh_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the saved tables up to date with new annotation lists; returns the KO-pathway pairs.

    The hits per gene come from the saved tables. Applying the same lists again changes nothing.
    """
    tables = saved_tables(spark, data_dir)
    return ops.ko_pathway_pairs(tables["ko_hits"], tables["KOmap"])


def row_counts(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """(table_name, row_count) for each named table; an empty table counts 0."""
    parts = [tables[n].agg(F.count("*").cast("bigint").alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the namespace, write the seven tables, return their row counts.

    Every table is written by overwrite from the inputs alone, so a rerun, or a
    rerun after a stop part-way, yields the same tables; nothing is appended.
    """
    reset_database(spark, database_location(spark))
    tables = build_tables(spark, data_dir)
    return row_counts(tables, TABLE_ORDER)
