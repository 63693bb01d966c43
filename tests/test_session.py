"""Output folders survive an application restart."""

from __future__ import annotations

from hitroll.session import OUTPUT_CONF, output_root


def test_output_root_is_stable(spark):
    saved = spark.conf.get(OUTPUT_CONF, None)
    try:
        spark.conf.unset(OUTPUT_CONF)
        base = spark.conf.get("spark.checkpoint.dir", None)
        root = output_root(spark)
        if base:
            # The configured base, not the context's per-application subfolder.
            assert root == base.rstrip("/") + "/hitroll-output"
        assert output_root(spark) == root
        spark.conf.set(OUTPUT_CONF, "/shared/out/")
        assert output_root(spark) == "/shared/out"
    finally:
        if saved is not None:
            spark.conf.set(OUTPUT_CONF, saved)
        else:
            spark.conf.unset(OUTPUT_CONF)


def test_a_submitted_session_keeps_its_settings(spark):
    from hitroll.session import build_session

    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "400")
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "400"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
