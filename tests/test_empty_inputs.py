"""Every job on tables that have their columns but no rows."""

from __future__ import annotations

import pytest

from hitroll.jobs import JOBS
from tests.conftest import PROJECT_TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, sf_small, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for t in PROJECT_TABLES:
        spark.read.parquet(f"{sf_small}/{t}.parquet").limit(0).coalesce(1).write.parquet(str(root / f"{t}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    if name in ("table_row_counts", "rebuild_database"):
        assert rows and all(r.row_count == 0 for r in rows)
    elif name == "approx_distinct_subjects":
        assert [tuple(r) for r in rows] == [(0, 0.0)]
    elif name == "ko_hits_linear_fit":
        assert rows[0].n == 0 and rows[0].slope is None
    elif name == "annotation_orphans":
        assert all(r.rows == 0 for r in rows) and len(rows) == 4
    elif name == "sequence_quality_audit":
        assert all(r.records == 0 for r in rows) and len(rows) == 2
    elif name == "parse_alignment_output":
        assert all(r.rows == 0 for r in rows)
    else:
        assert rows == []
