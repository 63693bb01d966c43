"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitroll.llm import (
    decontamination, language, mixing, nearest, packing, page_text, personal_data, ranked_search, simhash, suffix_tree, token_store, web_archive,
)
from hitroll.session import new_run_dir
from hitroll.sources.tables import read_table


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to binary files and report what a keyed read of the files gives back.

    (doc_id, start, n_tokens, ids_crc32): where each document's ids start among all
    ids, how many there are, and their checksum.
    """
    docs = read_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "token-store")
    token_store.write_store(docs, path)
    # Checksums are taken where the ids are read, so that only they travel to the join.
    stored = token_store.read_documents(spark, path).select(
        "shard", "document", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    found = token_store.locate(spark, path, docs.select("doc_id"))
    return found.join(stored, ["shard", "document"]).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1,024 tokens; one row a piece with its checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and report the records read back from the archive."""
    path = new_run_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    records = web_archive.read_records(spark, path)
    return records.select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, holding a third of the documents out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain an item of the benchmark, with the item and how much of it they cover."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(personal_data.listed("fixed"), 256).alias("base_sha256"), personal_data.listed("spans").alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = page_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a suffix tree and by word frequencies learned from nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = suffix_tree.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest.search(nearest.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 3, 1, 2, 3, 1, 2 and so on."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    index = ranked_search.build_index(read_table(spark, data_dir, "documents"))
    return ranked_search.search(index, read_table(spark, data_dir, "benchmark"))
