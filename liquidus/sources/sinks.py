"""Writers for the cleaned trade snapshot, the factor panel table and CSV exports.

All writers are distributed: every task writes its own part files, nothing
is gathered on one node. A writer never removes data: by default it fails
when the target path already exists, and the caller passes another save
mode only for a path it owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.operators.cleaning import TRADE_COLUMNS, trade_keys

BOM = "\ufeff"

FACTOR_EXPORT_COLUMNS = ("Stkcd", "Yearmon", "dolvol", "turn", "zero", "std_dolvol", "std_turn")

FACTOR_EXPORT_SCHEMA = (
    "Stkcd string, Yearmon int, dolvol double, turn double, zero bigint, "
    "std_dolvol double, std_turn double"
)


def write_trade_snapshot(classified: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write classified trade rows, but label rows, as Parquet partitioned by status and year.

    Valid and rejected rows are parts of one table, so the cells are read and
    cleaned once. Rows are clustered by year before the write so each task
    writes to few partition folders; Spark cuts a large year into several tasks.
    """
    status = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    rows = classified.where(~F.col("is_label")).withColumns({"status": status, **trade_keys()})
    (
        rows.select(*TRADE_COLUMNS, "reason", "trddt", "status")
        .hint("rebalance", "status", "year")
        .sortWithinPartitions("status", "year", "stock", "trade_date")
        .write.mode(mode)
        .partitionBy("status", "year")
        .parquet(path)
    )


def read_trade_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of a snapshot written by :func:`write_trade_snapshot`, columns in their usual order."""
    return spark.read.parquet(path).where("status = 'valid'").select(*TRADE_COLUMNS)


def read_rejected_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows of a snapshot: path, row_no, reason and the raw code and date cells."""
    rows = spark.read.parquet(path).where("status = 'rejected'")
    return rows.select("path", "row_no", "reason", F.col("stock").alias("stkcd"), "trddt")


def write_factor_panel(panel: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the panel as a Parquet table keyed by (stock, yearmon).

    Rows are hash-partitioned by stock and sorted by (stock, yearmon) within
    each file, so lookups of a stock's history read few row groups and a
    later join on the key reads sorted runs.
    """
    (
        panel.repartition("stock")
        .sortWithinPartitions("stock", "yearmon")
        .write.mode(mode)
        .parquet(path)
    )


def write_csv_with_bom(df: DataFrame, path: str, sort_cols: tuple[str, ...], mode: str = "errorifexists") -> None:
    """Write CSV with a header line, each part file starting with a UTF-8 byte-order mark.

    The rows are range-partitioned and sorted by ``sort_cols``, so the part
    files, read in name order, hold the rows in that order. The mark is
    written as the first character of the first column name, which puts it
    at the start of every part's header line. NULL is written as an empty
    field; infinities and NaN as ``Infinity``, ``-Infinity`` and ``NaN``,
    which read back as the same doubles.
    """
    first = df.columns[0]
    ordered = df.orderBy(*sort_cols).withColumnRenamed(first, BOM + first)
    (
        ordered.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV export with a declared schema (the marked header is skipped)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .csv(path)
    )


def factor_export_frame(panel: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rename panel keys to the export header names, in export column order."""
    return panel.select(
        F.col("stock").alias("Stkcd"),
        F.col("yearmon").alias("Yearmon"),
        "dolvol", "turn", "zero", "std_dolvol", "std_turn",
        *extra,
    )
