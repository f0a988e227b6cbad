"""Share counts per stock and month, the turnover denominator.

A stock can have several capital changes in one month and the change file is
not fully in date order, so "the" count of a month needs a rule:

* *last in file*: the row with the greatest (path, row_no), the legacy rule
  of the as-coded preset;
* *latest*: the row with the greatest (change_date, path, row_no).

``shares_in_effect`` carries the latest known non-null count forward to
every later month of the panel. Every choice is a ``max_by`` aggregate (with
map-side partial aggregation) or a window partitioned by stock over the
bounded stock-month spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _file_order():
    return F.struct("path", "row_no")


def _date_order():
    return F.struct("change_date", "path", "row_no")


def _pick(changes: DataFrame, order) -> DataFrame:
    picked = changes.groupBy("stock", "yearmon").agg(
        F.max_by(F.struct("shares", "change_date", "path", "row_no"), order).alias("r"),
        F.count(F.lit(1)).alias("n_changes"),
    )
    return picked.select(
        "stock", "yearmon",
        F.col("r.shares").alias("shares"),
        F.col("r.change_date").alias("change_date"),
        F.col("r.path").alias("path"),
        F.col("r.row_no").alias("row_no"),
        "n_changes",
    )


def monthly_shares_last_in_file(changes: DataFrame) -> DataFrame:
    """(stock, yearmon, shares, change_date) from the last row in file order; NULL shares become 0."""
    p = _pick(changes, _file_order())
    return p.select("stock", "yearmon", F.coalesce("shares", F.lit(0.0)).alias("shares"), "change_date")


def monthly_shares_latest(changes: DataFrame) -> DataFrame:
    """(stock, yearmon, shares, change_date) from the latest row by date; shares kept as is."""
    return _pick(changes, _date_order()).select("stock", "yearmon", "shares", "change_date")


def share_order_conflicts(changes: DataFrame) -> DataFrame:
    """Stock-months whose last change in file order is not the latest by date."""
    both = changes.groupBy("stock", "yearmon").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.max_by(F.struct("shares", "change_date", "path", "row_no"), _file_order()).alias("f"),
        F.max_by(F.struct("shares", "change_date", "path", "row_no"), _date_order()).alias("d"),
    )
    differ = (F.col("f.path") != F.col("d.path")) | (F.col("f.row_no") != F.col("d.row_no"))
    return both.where(differ).select(
        "stock", "yearmon", "n_changes",
        F.col("f.shares").alias("file_shares"),
        F.col("f.change_date").alias("file_date"),
        F.col("d.shares").alias("latest_shares"),
        F.col("d.change_date").alias("latest_date"),
    )


def monthly_known_shares(changes: DataFrame) -> DataFrame:
    """Per stock-month, the latest change row (by date) that has a share count."""
    known = changes.where(F.col("shares").isNotNull())
    return _pick(known, _date_order()).select(
        "stock", "yearmon", F.col("shares").alias("month_shares"), F.col("change_date").alias("month_as_of")
    )


def carry_shares_forward(cells: DataFrame) -> DataFrame:
    """Add ``shares`` and ``as_of``: the last known count up to each cell's month.

    ``cells`` must hold the dense spine (stock, month_id) with the columns of
    :func:`monthly_known_shares` joined on; the window is partitioned by
    stock, whose spine rows are bounded by the number of months.
    """
    w = Window.partitionBy("stock").orderBy("month_id").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last(
        F.when(F.col("month_shares").isNotNull(), F.struct("month_shares", "month_as_of")), ignorenulls=True
    ).over(w)
    return cells.withColumn("_carried", carried).select(
        "*",
        F.col("_carried.month_shares").alias("shares"),
        F.col("_carried.month_as_of").alias("as_of"),
    ).drop("_carried", "month_shares", "month_as_of")


def shares_in_effect(spine: DataFrame, changes: DataFrame) -> DataFrame:
    """(stock, yearmon, shares, as_of) for every spine cell."""
    cells = spine.join(monthly_known_shares(changes), ["stock", "yearmon"], "left")
    return carry_shares_forward(cells).select("stock", "yearmon", "shares", "as_of")


def daily_shares_as_of(days: DataFrame, changes: DataFrame) -> DataFrame:
    """Each day row with the shares of the latest change on or before its date (non-null counts only).

    An as-of join written as one ordered pass per stock: change events and
    day rows are unioned and sorted by date, events before days on the same
    date and, among events, by (path, row_no); every day row takes the last
    share count seen. No change row is paired with more than the rows that
    follow it in its own stock's sequence.
    """
    events = changes.where(F.col("shares").isNotNull()).select(
        "stock", F.col("change_date").alias("on"), F.lit(0).alias("kind"), "path", "row_no",
        F.col("shares").alias("ev_shares"), F.lit(None).cast("date").alias("trade_date"),
        F.lit(None).cast("double").alias("volume"),
    )
    rows = days.select(
        "stock", F.col("trade_date").alias("on"), F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("long").alias("row_no"),
        F.lit(None).cast("double").alias("ev_shares"), "trade_date", "volume",
    )
    w = Window.partitionBy("stock").orderBy("on", "kind", "path", "row_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    merged = events.unionByName(rows).withColumn("shares", F.last("ev_shares", ignorenulls=True).over(w))
    return merged.where(F.col("kind") == 1).select("stock", "trade_date", "volume", "shares")
