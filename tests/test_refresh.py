"""Saved tables after new lists or lines, and after a refresh that was stopped half-way."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from hitroll.plans import database, pipeline, rollup
from hitroll.sources.catalog import TABLE_ORDER
from tests.conftest import PROJECT_TABLES, rows_of


@pytest.fixture
def folder(sf_small, tmp_path):
    for name in PROJECT_TABLES:
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def _replace(spark, folder, name, change):
    """Write a changed table over the file that holds it."""
    rows = change(spark.read.parquet(f"{folder}/{name}.parquet")).toPandas()
    rows.to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us")


def _new_lists(spark, folder):
    _replace(spark, folder, "gene_desc", lambda df: df.filter("line_no % 3 != 0").withColumn("description", F.concat(F.lit("new "), "description")))
    _replace(spark, folder, "gene_ko", lambda df: df.filter("line_no % 4 != 0").unionByName(df.limit(20).withColumn("ko", F.lit("K00001")).withColumn("line_no", F.col("line_no") + 9000)))
    _replace(spark, folder, "ko_paths", lambda df: df.filter("line_no % 5 != 0"))


def _tables(spark):
    return {name: rows_of(spark.table(f"hitroll.{name}")) for name in TABLE_ORDER}


def _expected(spark, folder):
    return {"result_blast": rows_of(rollup.result_blast(spark, folder)), "hsa_count": rows_of(rollup.hsa_count(spark, folder)),
            "hsa_description": rows_of(rollup.hsa_description(spark, folder)), "hsa_ko": rows_of(rollup.hsa_ko(spark, folder)),
            "ko_hits": rows_of(rollup.ko_hits(spark, folder)), "ko_description": rows_of(rollup.ko_description(spark, folder)),
            "KOmap": rows_of(rollup.komap(spark, folder))}


def test_new_lists_reuse_saved_hits(spark, folder, monkeypatch):
    database.rebuild_database(spark, folder)
    before = _tables(spark)
    _new_lists(spark, folder)
    want = _expected(spark, folder)
    monkeypatch.setattr(rollup, "hit_lines", None)  # the aligner lines are not read again
    pairs = rows_of(database.refresh_annotations(spark, folder))
    assert _tables(spark) == want != before
    assert pairs == rows_of(database.refresh_annotations(spark, folder)) and _tables(spark) == want


@pytest.mark.parametrize("saved_before_stop", [0, 3])
def test_a_stopped_refresh_leaves_no_mix(spark, folder, monkeypatch, saved_before_stop):
    database.rebuild_database(spark, folder)
    _new_lists(spark, folder)
    save, left = database.save_table, [saved_before_stop]

    def stopping(df, name):
        if not left[0]:
            raise InterruptedError(name)
        left[0] -= 1
        return save(df, name)

    monkeypatch.setattr(database, "save_table", stopping)
    with pytest.raises(InterruptedError):
        database.refresh_annotations(spark, folder)
    monkeypatch.setattr(database, "save_table", save)
    database.saved_tables(spark, folder)
    assert _tables(spark) == _expected(spark, folder)


def test_a_refresh_stopped_while_it_computes_changes_nothing(spark, folder, monkeypatch):
    database.rebuild_database(spark, folder)
    before = _tables(spark)
    _new_lists(spark, folder)
    monkeypatch.setattr(database.ops, "ko_hit_table", None)
    with pytest.raises(TypeError):
        database.refresh_annotations(spark, folder)
    assert _tables(spark) == before


def test_new_lines_give_new_reports(spark, folder):
    old = rows_of(pipeline.dashboard_report_data(spark, folder))
    _replace(spark, folder, "hit_lines", lambda df: df.filter("line_no % 2 = 0"))
    new = rows_of(pipeline.dashboard_report_data(spark, folder))
    assert new != old and rows_of(spark.table("hitroll.hsa_count")) == rows_of(rollup.hsa_count(spark, folder))
