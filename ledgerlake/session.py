"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library assumes: adaptive execution with skew-join
# splitting, ANSI casts, and a UTC session zone for the few zone-aware functions.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's defaults; explicit `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster names for checkpoints (`spark.checkpoint.dir`).

    Jobs write their staged tables and outputs below it, so they survive the loss of
    an executor. Only a local session without the setting gets a fresh folder of its
    own; on a cluster the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, below the work root."""
    return f"{work_root(spark)}/ledgerlake/{job}-{uuid.uuid4().hex[:12]}"
