"""Session helpers: the settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "parcelgrid", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, ANSI SQL and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; text timestamps and dates depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    On a cluster it must be set to a shared, fault-tolerant folder. Only a local
    session without one gets a fresh local folder, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelgrid-checkpoints-"))
    return sc.getCheckpointDir()


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's checkpoint directory for one job run.

    The checkpoint directory is the shared, fault-tolerant folder of the cluster;
    jobs write their snapshots, quarantines and stream checkpoints below it.
    """
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/parcelgrid/{purpose}-{uuid.uuid4().hex[:12]}"
