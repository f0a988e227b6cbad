"""Replay-safe micro-batch outputs that never delete anything.

Each attempt at a micro-batch writes into a fresh folder named by its batch
id and a random attempt id, then adds a one-row commit record. Readers keep
only committed attempts, the latest per batch. When a batch that already
committed is replayed after a restart, it is skipped. A failed attempt
leaves an uncommitted folder behind that no reader sees.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id long, attempt string"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, attempt) of the committed attempt of every batch (one small row per batch)."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(
            os.path.join(root, "commits")
        )
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    return sorted(r["batch_id"] for r in commits(spark, root).select("batch_id").collect())


def _parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int,
                writer: Callable[[DataFrame, str], None] = _parquet) -> bool:
    """Write one micro-batch's rows under ``root`` unless that batch already committed.

    Returns False when the batch was skipped as already committed.
    """
    spark = df.sparkSession
    if not commits(spark, root).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    writer(df, os.path.join(root, "data", f"batch_id={batch_id}", f"attempt={attempt}"))
    spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).write.parquet(
        os.path.join(root, "commits", f"{batch_id}-{attempt}")
    )
    return True


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed rows under ``root`` with their ``batch_id``; empty before the first commit."""
    done = commits(spark, root)
    try:
        data = spark.read.schema(schema + ", batch_id long, attempt string").parquet(os.path.join(root, "data"))
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id long")
    return data.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")
