"""Month axes and the stock-by-month panel spine.

Two axes number months from 0:

* the *observed* axis holds only months in which some stock had a capital
  change, numbered densely so calendar gaps close (the legacy month
  numbering, kept for the as-coded preset);
* the *calendar* axis holds every month from the first to the last month seen
  in trades or capital changes.

Both are bounded by the number of calendar months in the data (a few hundred),
so they are broadcast. Their bounds and lengths are computed once and enter
the plans as literals. The spine gives every stock with a capital change a
row for every axis month; it is generated per stock with ``explode`` over the
axis positions, which keeps it partitioned by stock and avoids a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index, yearmon_from_index


def observed_axis(changes: DataFrame) -> DataFrame:
    """(yearmon, month_id) for each month with a capital change, numbered densely.

    The global window runs over the distinct months only, which are bounded
    by the calendar, never over trade or change rows.
    """
    months = changes.select("yearmon").distinct()
    return months.select(
        "yearmon",
        (F.dense_rank().over(Window.orderBy("yearmon")) - 1).cast("int").alias("month_id"),
    )


def month_bounds(*frames: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest month index of the frames' ``yearmon``.

    Each frame is reduced to two numbers by a partial aggregate before
    anything reaches the driver; the result is two integers.
    """
    parts = [f.select(F.min("yearmon").alias("lo"), F.max("yearmon").alias("hi")) for f in frames]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    row = both.select(month_index(F.min("lo")).alias("lo"), month_index(F.max("hi")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def calendar_axis(spark: SparkSession, *frames: DataFrame) -> DataFrame:
    """(yearmon, month_id) for every calendar month spanned by the frames' ``yearmon``."""
    bounds = month_bounds(*frames)
    if bounds is None:
        return spark.createDataFrame([], "yearmon int, month_id int")
    lo, hi = bounds
    return spark.range(lo, hi + 1, numPartitions=1).select(
        yearmon_from_index(F.col("id")).alias("yearmon"),
        (F.col("id") - F.lit(lo)).cast("int").alias("month_id"),
    )


def panel_stocks(changes: DataFrame) -> DataFrame:
    """Distinct stock codes of the capital-change rows."""
    return changes.select("stock").distinct()


def panel_spine(stocks: DataFrame, axis: DataFrame) -> DataFrame:
    """(stock, yearmon, month_id) for every stock and every axis month.

    Axis month ids run densely from 0, so each stock row expands to its
    months by ``explode(sequence(...))`` over the axis length (counted once,
    a few hundred at most); the month-bounded axis is then broadcast to label
    each position with its ``yearmon``.
    """
    n_months = axis.count()
    if n_months == 0:
        return stocks.select("stock", F.lit(None).cast("int").alias("yearmon"),
                             F.lit(None).cast("int").alias("month_id")).where(F.lit(False))
    expanded = stocks.select(
        "stock", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))).alias("month_id")
    )
    return expanded.join(F.broadcast(axis), "month_id").select("stock", "yearmon", "month_id")


def with_month_index(df: DataFrame, col: str = "yearmon", name: str = "mi") -> DataFrame:
    """Add the month index of a ``yearmon`` column, for calendar lags."""
    return df.withColumn(name, month_index(F.col(col)))
