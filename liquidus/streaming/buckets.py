"""Tables that micro-batches keep current by replacing only the parts they touch.

Rows lie in a fixed number of buckets by stock. A micro-batch writes new
versions of the buckets its stocks fall into, for all tables together, and then
one commit record that names them. Readers take each bucket's last committed
version. So the work of a batch depends on the stocks in it, an attempt that
fails before its record changes nothing, and a batch that is replayed starts
again from the versions before it. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT = "batch_id long, attempt string, bucket int, last_month int"


class BucketedTables:
    """The tables under ``root``, with a schema for each name; every one has a column ``stock``."""

    def __init__(self, root: str, schemas: dict[str, str], buckets: int = 64):
        self.root = root
        self.schemas = schemas
        self.buckets = buckets

    def bucket_of(self, stock: str = "stock") -> Column:
        return F.pmod(F.xxhash64(stock), F.lit(self.buckets)).cast("int")

    def commits(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """(batch_id, attempt, bucket, last_month) of all committed batches, or of those before one."""
        try:
            log = spark.read.schema(_COMMIT).option("recursiveFileLookup", "true").parquet(os.path.join(self.root, "commits"))
        except AnalysisException:
            return spark.createDataFrame([], _COMMIT)
        return log if before is None else log.where(F.col("batch_id") < before)

    def read(self, spark: SparkSession, name: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The last committed rows of a table, of all buckets or some; with ``before``, as they were before that batch."""
        log = self.commits(spark, before)
        if buckets is not None:
            log = log.where(F.col("bucket").isin(buckets))
        last = log.groupBy("bucket").agg(F.max(F.struct("batch_id", "attempt")).alias("v"))
        versions: dict[str, list[int]] = {}
        for row in last.select("bucket", "v.attempt").collect():  # one row for each bucket
            versions.setdefault(row["attempt"], []).append(row["bucket"])
        out = spark.createDataFrame([], self.schemas[name])
        for attempt, held in versions.items():
            part = spark.read.schema(f"{self.schemas[name]}, bucket int").parquet(self._path(attempt, name))
            out = out.unionByName(part.where(F.col("bucket").isin(held)).drop("bucket"))
        return out

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def stage(self, df: DataFrame, attempt: str, name: str) -> DataFrame:
        """Write rows of an attempt and return them as read back."""
        path = self._path(attempt, name)
        rows = df.withColumn("bucket", self.bucket_of())
        rows.repartition("bucket").sortWithinPartitions("bucket", "stock").write.parquet(path)
        return df.sparkSession.read.schema(rows.schema).parquet(path)

    def commit(self, spark: SparkSession, batch_id: int, attempt: str, buckets: list[int], last_month: int | None) -> None:
        """Make the attempt's rows the current version of ``buckets``."""
        rows = [(batch_id, attempt, b, last_month) for b in buckets]
        spark.createDataFrame(rows, _COMMIT).coalesce(1).write.parquet(os.path.join(self.root, "commits", f"{batch_id}-{attempt}"))

    def _path(self, attempt: str, name: str) -> str:
        return os.path.join(self.root, "data", attempt, name)
