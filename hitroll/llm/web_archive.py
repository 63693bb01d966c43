"""A content-addressed web archive: every payload is stored once, every record keeps its exact header.

``write_archive`` turns pages into WARC records in two tables:

* ``payloads``: the bytes of each distinct payload under its SHA-256 digest,
* ``records``: each record's header text, exactly as a WARC file has it, and the
  digest of its payload.

Among records with equal payloads the one with the largest key is a ``response``;
the others are ``revisit`` records that refer to it. ``read_records`` parses the
headers and joins them with what the stored bytes say of themselves;
``restore_records`` joins header and payload to the original record.

A null payload counts as empty. Rows with equal keys and payloads are separate
records; one of them is the response if their key is the largest. A null key
ranks below all others and reads back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
CAPTURED_AT = "1970-01-01T00:00:00Z"
#: Digits of numbers to base 32 as Spark writes them, and the base32 alphabet of RFC 4648 in the same order.
NUMBER_DIGITS, BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URI = "urn:record:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of ``payload`` in base32, as WARC digests are written: five hex digits make four letters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), NUMBER_DIGITS, BASE32_ALPHABET)


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that aren't null, ended by an empty line."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), F.concat_ws("", *lines), F.lit(CRLF))


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", captured_at: str = CAPTURED_AT
) -> None:
    """Write one WARC record for each row of ``pages`` under ``path``."""
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("rank"), F.col(url).alias("url"), content.alias("payload"))
    # Payloads are reduced where they are read: of copies in one task only one travels.
    stored = rows.groupBy(F.sha2("payload", 256).alias("sha256")).agg(F.first("payload").alias("payload"))
    stored.write.parquet(f"{path}/payloads")

    facts = rows.select("key", "rank", "url", F.sha2("payload", 256).alias("sha256"), base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("size"))
    # The number tells rows apart that have the same key and payload.
    numbered = facts.withColumn("row", F.monotonically_increasing_id())
    newest = F.max(F.struct("rank", "row", "key", "url"))
    first = numbered.groupBy("sha256").agg(newest.alias("newest"))
    records = numbered.join(first, "sha256")
    is_response = F.col("row") == F.col("newest.row")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("size"), F.lit(CRLF * 2))
    revisit = lambda value: F.when(~is_response, value)
    uri = lambda k: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(k, F.lit("")), F.lit(">"))
    header = _header(
        ("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        ("WARC-Record-ID", uri(F.col("key"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Profile", revisit(F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", revisit(uri(F.col("newest.key")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(is_response, F.col("size")).otherwise(0)).cast("string")),
    )
    records.select("sha256", F.concat(header, http).alias("header")).write.parquet(f"{path}/records")


def _field(name: str, before: str = "", after: str = "") -> Column:
    """The value of a header field, empty if it isn't there."""
    # Only CRLF ends a line; other line breaks, also those beyond ASCII, are part of a value.
    return F.regexp_extract("header", f"(?s)\\r\\n{name}: {before}(.*?){after}\\r\\n", 1)


def _reference(name: str) -> Column:
    return F.nullif(_field(name, f"<{RECORD_URI}", ">"), F.lit(""))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(sha256, payload) of the stored payloads; raises for bytes that no longer have their digest."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "sha256"))
    payload = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(damaged.cast("binary"))
    return spark.read.parquet(f"{path}/payloads").select("sha256", payload.alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(key, url, record_type, refers_to, payload_bytes, payload_digest) of every record.

    Type and references come from the header, size and digest from the stored payload.
    Only these figures are joined; the payloads stay where they are read.
    """
    payloads = read_payloads(spark, path).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    headers = spark.read.parquet(f"{path}/records").select(
        "sha256",
        _reference("WARC-Record-ID").alias("key"),
        F.nullif(_field("WARC-Target-URI"), F.lit("")).alias("url"),
        _field("WARC-Type").alias("record_type"),
        _reference("WARC-Refers-To").alias("refers_to"),
    )
    return headers.join(payloads, "sha256").drop("sha256")


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload, record) of every record; ``record`` is what a WARC file holds of it.

    A revisit's own bytes end with its header; its payload is restored beside them.
    """
    records = spark.read.parquet(f"{path}/records").join(read_payloads(spark, path), "sha256")
    body = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), body, F.lit((CRLF * 2).encode()))
    return records.select("header", "payload", record.alias("record"))
