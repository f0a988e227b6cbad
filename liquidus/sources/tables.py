"""Readers for the raw input tables.

The export folder has already been decoded into Parquet tables of cell text:
``trade_cells`` (one row per sheet row of every trade workbook),
``workbook_files`` (the folder listing), ``capchg_cells`` (share-capital
change sheets), ``capchg_feed`` (the same rows as they landed), ``stock_industry`` and ``industry_classes``. Reading Parquet
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRADE_CELLS = "trade_cells"
WORKBOOK_FILES = "workbook_files"
CAPCHG_CELLS = "capchg_cells"
CAPCHG_FEED = "capchg_feed"
DISTRIBUTIONS = "distributions"
STOCK_INDUSTRY = "stock_industry"
INDUSTRY_CLASSES = "industry_classes"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def trade_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRADE_CELLS)


def workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WORKBOOK_FILES)


def capchg_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CAPCHG_CELLS)


def capchg_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of ``capchg_cells`` with the time at which each landed."""
    return read_table(spark, base_dir, CAPCHG_FEED)


def distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notices of cash dividends and bonus shares."""
    return read_table(spark, base_dir, DISTRIBUTIONS)


def stock_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STOCK_INDUSTRY)


def industry_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INDUSTRY_CLASSES)
