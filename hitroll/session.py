"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local folders on a cluster: lineage cuts, written tables
and streaming checkpoints all live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.hitroll.output.dir"


#: Settings of a single-machine session; a cluster keeps those it was submitted with.
LOCAL_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}


def build_session(app: str = "hitroll", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC times and no web page; everything else is as submitted.

    Only a session that is started here on a local ``master`` gets ``LOCAL_SETTINGS``.
    """
    builder = SparkSession.builder.appName(app).config("spark.sql.session.timeZone", "UTC")
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitroll-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables, files and stream state.

    ``spark.hitroll.output.dir`` if set, else a folder under the configured
    ``spark.checkpoint.dir``. The configured base is used rather than the
    context's own checkpoint folder (which adds a fresh random subfolder per
    application), so a restarted application finds its stream checkpoints.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/") + "/hitroll-output"
    return checkpoint_root(spark).rstrip("/") + "/hitroll-output"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the output root for one run of one job."""
    return f"{output_root(spark)}/{purpose}/{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    A reliable checkpoint survives executor loss, unlike a local checkpoint, and
    keeps iterative plans from growing without bound.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
