"""The analysis namespace and its seven typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_DATABASE = "hitroll"

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "result_blast": T.StructType(
        [
            T.StructField("file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("cds", T.StringType()),
            T.StructField("subject", T.StringType()),
            T.StructField("identity", T.DoubleType()),
            T.StructField("evalue", T.StringType()),
            T.StructField("score", T.IntegerType()),
        ]
    ),
    "hsa_count": T.StructType(
        [
            T.StructField("cds", T.StringType()),
            T.StructField("hits", T.LongType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "hsa_description": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("cds", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "hsa_ko": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("cds", T.StringType()),
            T.StructField("ko", T.StringType()),
            T.StructField("hits", T.LongType()),
        ]
    ),
    "ko_hits": T.StructType(
        [
            T.StructField("ko", T.StringType()),
            T.StructField("total_cds", T.LongType()),
            T.StructField("total_hits", T.LongType()),
            T.StructField("ko_desc", T.StringType()),
        ]
    ),
    "ko_description": T.StructType(
        [
            T.StructField("ko", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "KOmap": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("ko", T.StringType()),
            T.StructField("path_desc", T.StringType()),
        ]
    ),
}

TABLE_ORDER = list(TABLE_SCHEMAS)


def reset_database(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> None:
    """Drop and recreate the namespace at ``location`` with its seven typed, empty tables."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    for name, schema in TABLE_SCHEMAS.items():
        spark.catalog.createTable(f"{database}.{name}", schema=schema, source="parquet")


def ensure_database(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def save_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` and return a scan of the written table.

    ``mode`` is "overwrite" (drop and create, or truncate and reload) or "append"
    (add rows to an existing table). The jobs always overwrite, so reruns are
    idempotent.

    Columns are cast to the table's declared types, so the stored schema is fixed
    whatever expression produced them.
    """
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    full = f"{database}.{name}"
    df.write.mode(mode).format("parquet").saveAsTable(full)
    return df.sparkSession.table(full)
