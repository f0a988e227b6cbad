"""Keep the factor panel table current as trade workbooks and capital changes land.

Both kinds of rows are read as streams and handled by one query, so a
micro-batch can hold either or both. Three tables are kept in buckets by stock
(:mod:`liquidus.streaming.buckets`): monthly sums of the trades, which new rows
are merged into without reading daily rows again; the capital changes; and the
panel cells. Each batch merges its rows into the first two for the buckets it
touches, and recomputes those buckets' panel cells from them:

* a trade bears on its own month and the three after it;
* a capital change bears on every month in which its share count is in effect,
  and a stock enters the panel with its first change;
* cells that stop qualifying are gone from the new version.

All cells come from the merged tables, so neither the cut into batches nor the
order of the two streams changes the result.

The panel ends with the last month seen in any trade or change. A stock's cells
are kept for the three months after its last trade, and readers leave out those
past the panel's end. So a new month costs nothing for stocks without news.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liquidus.functions import month_index, yearmon_from_index
from liquidus.operators import cleaning, factors
from liquidus.streaming.buckets import BucketedTables
from liquidus.streaming.trade_stream import classified_stream

MONTHS_SCHEMA = (
    "stock string, yearmon int, n_rows bigint, volume double, amount double, zero_rows bigint, "
    "mean_amount double, m2_amount double, mean_volume double, m2_volume double"
)
CHANGES_SCHEMA = "stock string, change_date date, shares double, path string, row_no bigint, yearmon int"
PANEL_SCHEMA = (
    "stock string, yearmon int, dolvol double, turn double, zero bigint, std_dolvol double, std_turn double"
)
FEED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("stkcd", T.StringType()),
    T.StructField("shrchgdt", T.StringType()),
    T.StructField("nshra", T.StringType()),
    T.StructField("nshrttl", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
DEPENDENT_MONTHS = 3


def panel_tables(out_dir: str) -> BucketedTables:
    return BucketedTables(os.path.join(out_dir, "upsert"), {"months": MONTHS_SCHEMA, "changes": CHANGES_SCHEMA, "panel": PANEL_SCHEMA})


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream of decoded capital-change rows from the Parquet files landing in ``feed_dir``."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(feed_dir)


def own_spine(months: DataFrame, changes: DataFrame) -> DataFrame:
    """(stock, yearmon, month_id): each changed stock's months from its first row to three after its last trade."""
    traded = months.select("stock", month_index(F.col("yearmon")).alias("traded"), F.lit(None).cast("int").alias("changed"))
    changed = changes.select("stock", F.lit(None).cast("int"), month_index(F.col("yearmon")))
    span = traded.union(changed).groupBy("stock").agg(
        F.least(F.min("traded"), F.min("changed")).alias("lo"), F.max("traded").alias("hi"), F.max("changed").alias("changed")
    ).where(F.col("hi").isNotNull() & F.col("changed").isNotNull())
    # Changes after the last trade have no cell of their own to bear on.
    ids = F.explode(F.sequence(F.col("lo"), F.col("hi") + DEPENDENT_MONTHS))
    return span.select("stock", ids.alias("month_id")).select("stock", yearmon_from_index(F.col("month_id")).alias("yearmon"), "month_id")


def merge_batch(tables: BucketedTables, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of trades and changes (told apart by ``change_date``) into the tables."""
    spark = batch.sparkSession
    if not tables.commits(spark).where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = tables.new_attempt()
    trades, changes = batch.where(F.col("change_date").isNull()), batch.where(F.col("change_date").isNotNull())
    new_months = tables.stage(trades.groupBy("stock", "yearmon").agg(*factors.mergeable_sums()), attempt, "new_months")
    new_changes = tables.stage(changes.select("stock", "change_date", "shares", "path", "row_no", "yearmon"), attempt, "new_changes")
    news = new_months.select("bucket", "yearmon").union(new_changes.select("bucket", "yearmon"))
    touched = news.groupBy("bucket").agg(F.max("yearmon").alias("last")).collect()  # one row for each bucket at most
    if not touched:
        return
    buckets = [row["bucket"] for row in touched]
    months = tables.read(spark, "months", batch_id, buckets).unionByName(new_months.drop("bucket"))
    months = tables.stage(factors.merge_sums(months), attempt, "months").drop("bucket")
    changes = tables.read(spark, "changes", batch_id, buckets).unionByName(new_changes.drop("bucket"))
    changes = tables.stage(changes, attempt, "changes").drop("bucket")
    cells = factors.factor_cells(own_spine(months, changes), factors.monthly_figures(months), changes)
    tables.stage(factors.factor_panel(cells), attempt, "panel")
    tables.commit(spark, batch_id, attempt, buckets, max(row["last"] for row in touched))


def start_panel_upsert(cells: DataFrame, feed: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge landing trade rows (``cells``) and capital changes (``feed``) into the panel table under ``out_dir/upsert``."""
    tables = panel_tables(out_dir)
    trades = cleaning.valid_trades(classified_stream(cells)).select("stock", "yearmon", "volume", "amount")
    changes = cleaning.clean_capital_changes(feed).select("stock", "yearmon", "change_date", "shares", "path", "row_no")
    both = trades.unionByName(changes, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(tables, batch, batch_id)).option(
        "checkpointLocation", os.path.join(checkpoint_dir, "upsert")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The panel after all committed batches, up to the last month seen in any trade or change."""
    tables = panel_tables(out_dir)
    end = tables.commits(spark).agg(F.max("last_month")).first()[0]
    return tables.read(spark, "panel").where(F.col("yearmon") <= F.lit(end))
