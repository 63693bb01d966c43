"""Physical plans: no cartesian products, and Python workers only where alignment needs them."""

from __future__ import annotations

import pytest

from hitroll.jobs import JOBS
STREAMING = {n for n in JOBS if n.startswith("stream_")} | {"upsert_gene_counts", "incremental_ko_hits_refresh"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    from hitroll.plans import rollup

    plan = _plan(rollup.result_blast(spark, sf_small))
    assert "PushedFilters: [IsNotNull(line), Not(StringStartsWith(line,#))]" in plan
    assert "ReadSchema: struct<file:string,line_no:bigint,line:string>" in plan
