"""Spark session setup and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh folder of its own, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_ROWS_IN_PART = 250_000


def build_session(app_name: str = "liquidus", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the factor jobs are written for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is pinned so dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions.

    On a cluster the folder must be shared storage named by the operator in
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor, so a non-local session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CONF_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at shared storage before running jobs that checkpoint"
        )
    folder = tempfile.mkdtemp(prefix="liquidus-ckpt-")
    spark.conf.set(_CONF_KEY, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def brought_together(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """``rows`` with equal ``keys`` in one place, in at least as many parts as the session has shuffle partitions.

    Without a number Spark merges parts by their compressed size. Daily rows take
    several times that in a task's sorts, so its memory would grow with the data.
    For the same reason large tables need more parts: give their size as ``n_rows``.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, -(-n_rows // _ROWS_IN_PART)), *keys)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one job's output."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
