"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster's own values win where already set.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "rentlake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the tables the jobs write: ``rentlake.warehouse.dir`` if set,
    else ``<spark.sql.warehouse.dir>/rentlake``."""
    explicit = spark.conf.get("rentlake.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rentlake"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate data under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which a cluster points at
    shared storage so that intermediate tables survive the loss of an
    executor. Every call returns a new, unused path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{root.rstrip('/')}/rentlake-{name}-{uuid.uuid4().hex}"
