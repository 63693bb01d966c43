"""The command line lists jobs and runs one."""

from __future__ import annotations

from hitroll.__main__ import main
from hitroll.jobs import JOBS


def test_list(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(JOBS) and "rebuild_database" in names


def test_run_job_to_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "top")
    JOBS["top_genes"](spark, sf_small).write.mode("overwrite").parquet(out)
    assert spark.read.parquet(out).count() == 10
