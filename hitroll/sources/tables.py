"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HIT_LINES_SCHEMA = "file string, line_no bigint, aligned_at timestamp, line string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``data_dir``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def hit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligner output, one row per text line: (file, line_no, aligned_at, line)."""
    return read_table(spark, data_dir, "hit_lines")


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read a table as a stream: its one file, or the files of its folder as they arrive.

    A stream takes a plain path for a folder; only a pattern may also name a single file.
    """
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"{{{name}}}"))
