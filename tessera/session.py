"""Session creation, table loading and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session gets unless the caller overrides them: UTC time, adaptive
# execution (runtime partition coalescing, skew-join splitting, size-checked broadcast
# of small sides) and Arrow transfer for pandas-based operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "tessera", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session or build one with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only a local-mode session
    without that setting gets a fresh folder of its own; a cluster session without it
    is an error, since a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused location under :func:`work_dir` for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage of a multi-stage plan so that a lost executor recomputes from the
    written table, not from the original scan, and lets later stages reuse the result.
    """
    path = new_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
