"""Cleaning of decoded spreadsheet rows into typed trade and capital-change rows.

Every rule is a column expression, so cleaning is one narrow projection over
the scan: no shuffle, no Python, and Parquet pruning keeps only the cell
columns that are used.

Trade rows
    Label rows (code ``证券代码`` or ``没有单位``) are dropped. A remaining row
    is *bad* and goes to quarantine, with the first reason that applies:
    ``missing_code`` (blank code), ``bad_date`` (not a real ``Y-M-D`` day) or
    ``bad_number`` (a measure holding non-numeric text). Blank measures become
    0. Repeated trades in several files are all kept.

Capital changes
    The first two rows of every file are skipped whatever they hold. A row
    with a blank code or a bad date is quarantined; a blank or non-numeric
    share count becomes NULL, and 0 stays 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquidus.functions import (
    bad_measure,
    is_blank,
    is_label_code,
    measure,
    number_or_null,
    parse_ymd,
    yearmon_of,
)
from liquidus.sources.discovery import discover_workbooks

TRADE_MEASURES = ("prccls", "tolstknum", "tolstknva")

TRADE_COLUMNS = (
    "stock", "trade_date", "price", "volume", "amount", "trdsta",
    "path", "row_no", "year", "month", "date_key", "yearmon",
)

CHANGE_COLUMNS = ("stock", "change_date", "shares", "total_shares", "path", "row_no", "yearmon")

MISSING_CODE = "missing_code"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


def cells_of_read_files(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Trade cell rows whose workbook is listed in the folder and passes the file rules.

    The file rules are evaluated once per file, on the listing. Few workbooks
    have rows and are not to be read, so only their paths are broadcast, and the
    cells stay where they are however long the listing grows. ``cells`` is read
    twice, once for its paths alone.
    """
    listed = discover_workbooks(files).select("path")
    unread = cells.select("path").distinct().join(listed, "path", "left_anti")
    return cells.where(F.col("path").isNotNull()).join(F.broadcast(unread), "path", "left_anti")


def classify_trade_cells(cells: DataFrame) -> DataFrame:
    """Parse every trade cell row and tag it as label, bad (with reason) or valid."""
    trade_date = parse_ymd(F.col("trddt"))
    reason = (
        F.when(is_blank(F.col("stkcd")), F.lit(MISSING_CODE))
        .when(trade_date.isNull(), F.lit(BAD_DATE))
        .when(
            bad_measure(F.col("prccls")) | bad_measure(F.col("tolstknum")) | bad_measure(F.col("tolstknva")),
            F.lit(BAD_NUMBER),
        )
    )
    return cells.select(
        "path",
        "row_no",
        "loaded_at",
        F.col("stkcd"),
        F.col("trddt"),
        is_label_code(F.col("stkcd")).alias("is_label"),
        reason.alias("reason"),
        F.col("stkcd").alias("stock"),
        trade_date.alias("trade_date"),
        measure(F.col("prccls")).alias("price"),
        measure(F.col("tolstknum")).alias("volume"),
        measure(F.col("tolstknva")).alias("amount"),
        F.col("trdsta"),
        (is_blank(F.col("tolstknum")) | is_blank(F.col("tolstknva"))).alias("blank_measure"),
    )


def valid_trades(classified: DataFrame) -> DataFrame:
    """Typed trade rows with month keys, plus ``loaded_at`` and ``blank_measure``."""
    return (
        classified.where(~F.col("is_label") & F.col("reason").isNull())
        .withColumns(trade_keys())
        .select(*TRADE_COLUMNS, "loaded_at", "blank_measure")
    )


def trade_keys() -> dict[str, Column]:
    """The year, month and day keys of a row's trade date."""
    d = F.col("trade_date")
    return {"year": F.year(d), "month": F.month(d), "date_key": F.date_format(d, "yyyyMMdd"), "yearmon": yearmon_of(d)}


def quarantined_trades(classified: DataFrame) -> DataFrame:
    """Rejected non-label rows: path, row_no, reason and the raw code and date cells."""
    return classified.where(~F.col("is_label") & F.col("reason").isNotNull()).select(
        "path", "row_no", "reason", "stkcd", "trddt"
    )


def clean_trades(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Valid trade rows of the read workbooks (see :func:`valid_trades`)."""
    return valid_trades(classify_trade_cells(cells_of_read_files(cells, files)))


def classify_change_cells(cells: DataFrame) -> DataFrame:
    """Skip the two leading rows of each file and tag the rest valid or bad."""
    change_date = parse_ymd(F.col("shrchgdt"))
    reason = (
        F.when(is_blank(F.col("stkcd")), F.lit(MISSING_CODE))
        .when(change_date.isNull(), F.lit(BAD_DATE))
    )
    return cells.where(F.col("row_no") >= 2).select(
        "path",
        "row_no",
        F.col("stkcd"),
        F.col("shrchgdt"),
        reason.alias("reason"),
        F.col("stkcd").alias("stock"),
        change_date.alias("change_date"),
        number_or_null(F.col("nshra")).alias("shares"),
        number_or_null(F.col("nshrttl")).alias("total_shares"),
    )


def clean_capital_changes(cells: DataFrame) -> DataFrame:
    """Typed capital-change rows; repeated rows are all kept."""
    return (
        classify_change_cells(cells)
        .where(F.col("reason").isNull())
        .select(
            "stock", "change_date", "shares", "total_shares", "path", "row_no",
            yearmon_of(F.col("change_date")).alias("yearmon"),
        )
    )


def quarantined_changes(cells: DataFrame) -> DataFrame:
    """Capital-change rows rejected for a blank code or a bad date."""
    return classify_change_cells(cells).where(F.col("reason").isNotNull()).select(
        "path", "row_no", "reason", "stkcd", "shrchgdt"
    )
