"""Cleans a document table and packs what is left into training sequences.

Each stage takes the documents that its predecessor kept and returns those it keeps;
the last returns the packed pieces. ``run`` writes every stage's result to the shared
folder, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.llm import decontamination, language, packing, personal_data, simhash
from hitroll.llm.shared import written
from hitroll.sources.tables import read_table

#: A column name that no table has.
ROW = " row"


def _identity() -> Column:
    """What tells documents apart, also those without an id; known ids come first in order."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or without any letter.

    Only the prediction ``und`` rejects a document. Every predicted language is kept, also
    an ambiguous one. If no document has a language to learn from, nothing is predicted,
    and all texts with a letter are kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    told = language.identify(docs, model)
    return told.filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    named = docs.withColumn(ROW, _identity())
    groups = simhash.near_duplicates(named, key=ROW)
    kept = groups.select(F.col("component_id").alias(ROW)).distinct()
    return named.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by their kind and count characters anew."""
    named = docs.withColumn(ROW, _identity())
    found = personal_data.find_personal_data(named, key=ROW).filter(F.size("spans") > 0)
    found = found.select(ROW, F.col("spans").alias(" spans")).dropDuplicates([ROW])
    text = F.when(F.col(" spans").isNull(), F.col("text")).otherwise(personal_data.redacted(F.col("text"), F.col(" spans")))
    redacted = named.join(found, ROW, "left").withColumn("text", text)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass the stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
