"""Reading input tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liquidus.session import scratch_path

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(documents: DataFrame) -> DataFrame:
    """doc_id and text, handed to Python a thousand rows at a time.

    Spark's default of ten thousand would fill a worker's memory where texts are long.
    """
    conf = documents.sparkSession.conf
    if int(conf.get(_BATCH_ROWS, "10000")) > 1000:
        conf.set(_BATCH_ROWS, "1000")
    return documents.select("doc_id", "text")
