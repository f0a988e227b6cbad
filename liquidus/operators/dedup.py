"""One trade row per stock and day, and reports on the copies.

The same stock and day appears in several workbooks: overlapping exports,
files downloaded twice, and re-exports with revised values that land later.
The kept row is the one from the most recently landed file (ties: greatest
path, then greatest row number), so a revision replaces what it revises.

The kept row is picked after the rows of each stock and month have been brought
together. Few days have copies, so picking within each task first would sort
everything that the task reads and still send nearly all of it. A stock that
sits in many workbooks is spread over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquidus.operators.factors import mergeable_sums
from liquidus.session import brought_together

_KEPT = ("price", "volume", "amount", "trdsta", "path", "row_no", "loaded_at")
_DAY = ("stock", "yearmon", "trade_date")


def _by_month(trades: DataFrame, n_rows: int) -> DataFrame:
    """The rows of a stock and month in one place, where figures by day and by month need no further shuffle."""
    return brought_together(trades, "stock", "yearmon", n_rows=n_rows)


def latest_trade_per_day(trades: DataFrame, n_rows: int = 0) -> DataFrame:
    """(stock, trade_date, price, volume, amount, trdsta, path, row_no, yearmon, loaded_at).

    ``n_rows``, about how many trades there are, keeps the parts of large tables small.
    """
    picked = _by_month(trades, n_rows).groupBy(*_DAY).agg(
        F.max_by(F.struct(*_KEPT), F.struct("loaded_at", "path", "row_no")).alias("r")
    )
    return picked.select("*", "r.*").select("stock", "trade_date", *_KEPT[:-1], "yearmon", "loaded_at")


def stock_days(trades: DataFrame, n_rows: int = 0) -> DataFrame:
    """The figures of both views of a stock's day, from one pass over the rows.

    ``price``, ``day_volume`` and ``day_amount`` are those of the kept row. The
    other columns count every copy and merge into monthly figures with
    :func:`liquidus.operators.factors.merge_sums`. ``n_rows`` is about how many
    trades there are.
    """
    kept = F.max_by(F.struct("price", "volume", "amount"), F.struct("loaded_at", "path", "row_no"))
    days = _by_month(trades, n_rows).groupBy(*_DAY).agg(kept.alias("r"), *mergeable_sums())
    return days.select(
        "*", F.col("r.price").alias("price"), F.col("r.volume").alias("day_volume"), F.col("r.amount").alias("day_amount")
    ).drop("r")


def duplicate_stock_days(trades: DataFrame) -> DataFrame:
    """Stock-days with two or more valid rows, with file and version counts."""
    agg = trades.groupBy("stock", "trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("path").alias("n_files"),
        F.count_distinct("price", "volume", "amount").alias("n_versions"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        "stock", "trade_date", "n_rows", "n_files", "n_versions",
        (F.col("n_versions") > 1).alias("conflicting"),
    )
