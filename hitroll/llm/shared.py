"""Small helpers the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hitroll.session import new_run_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and continue from the files.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks_of(texts: list[str | None], characters: int):
    """(first, end) index ranges of ``texts`` holding about ``characters`` characters each, one text at least."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > characters:
            yield first, i
            first, held = i, 0
        held += size + 1
    if first < len(texts):
        yield first, len(texts)


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    """The Arrow types that Spark expects for the fields of ``schema``."""
    return to_arrow_schema(schema).types
