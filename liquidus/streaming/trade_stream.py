"""Streaming ingest of trade workbooks as their decoded rows land in a folder.

Decoded cell rows of each newly landed workbook arrive as Parquet files in a
landing folder. ``readStream`` picks up new files; the rows are cleaned by the
same rules as the batch ingest (file rules tested on each row's path, label
rows dropped, bad rows quarantined).

Lateness
    A valid row is *late* when its file landed after the deadline of its
    trade month: 00:00 on the first day of the next month plus 60 days. The
    test compares two columns of the row itself, so it is exact whatever the
    micro-batch boundaries are.

State
    Aggregations carry a watermark on the trade month (or day), or the landing
    day if that is earlier, with a delay longer than any on-time arrival can be
    (the month's length plus the 60 days, plus a day). So Spark evicts finished
    months without ever dropping an on-time row, whatever dates a file holds.

Exactly once
    Row outputs use the file sink, whose commit log makes each micro-batch
    land once even when a batch is replayed after a failure. Aggregates run
    in update mode and write each micro-batch's changed keys once, through a
    commit record per batch (:mod:`liquidus.streaming.commits`); the result
    is the latest row per key across batches. Every query keeps its progress
    in its own checkpoint folder and resumes from it after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liquidus.operators import cleaning
from liquidus.sources.discovery import is_read_path
from liquidus.streaming import commits

LATE_AFTER_DAYS = 60
# Longest time from a trading day to the deadline of its month: 31 days of
# the month, the 60 days of grace and one more day.
WATERMARK_DELAY = "92 days"

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("stkcd", T.StringType()),
    T.StructField("trddt", T.StringType()),
    T.StructField("prccls", T.StringType()),
    T.StructField("tolstknum", T.StringType()),
    T.StructField("tolstknva", T.StringType()),
    T.StructField("trdsta", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STREAM_TRADE_COLUMNS = (
    "stock", "trade_date", "price", "volume", "amount", "trdsta", "path", "row_no", "yearmon",
)


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of decoded cell rows from the Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def deadline(trade_date: Column) -> Column:
    """00:00 on the first day of the month after the trade month, plus 60 days."""
    first_next = F.add_months(F.trunc(trade_date, "month"), 1)
    return F.date_add(first_next, LATE_AFTER_DAYS).cast("timestamp_ntz")


def classified_stream(cells: DataFrame) -> DataFrame:
    """Cleaning classification of streamed cells of read workbooks (see :mod:`cleaning`).

    The file rules are tested on each row's own path, so workbooks that are
    exported while the job runs are read like those there at its start.
    """
    return cleaning.classify_trade_cells(cells.where(is_read_path(F.col("path"))))


def valid_stream(cells: DataFrame) -> DataFrame:
    """Valid trade rows of the stream with ``late`` and the event-time columns.

    Event time is never later than the landing: a row dated in the future
    would otherwise move the watermark past rows that are still on time.
    """
    v = cleaning.valid_trades(classified_stream(cells))
    return v.select(
        "*",
        (F.col("loaded_at") > deadline(F.col("trade_date"))).alias("late"),
        F.to_timestamp(F.least(F.trunc("trade_date", "month"), F.to_date("loaded_at"))).alias("month_ts"),
        F.to_timestamp(F.least("trade_date", F.to_date("loaded_at"))).alias("day_ts"),
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(cells: DataFrame, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Append cleaned rows to ``out_dir/trades`` (partitioned by year) and bad rows to ``out_dir/quarantine``."""
    classified = classified_stream(cells)
    trades = cleaning.valid_trades(classified).select(*STREAM_TRADE_COLUMNS, "year")
    bad = cleaning.quarantined_trades(classified)
    q1 = _run(
        trades.writeStream.format("parquet").partitionBy("year")
        .option("path", os.path.join(out_dir, "trades"))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "trades")),
        available_now,
    )
    q2 = _run(
        bad.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "quarantine"))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine")),
        available_now,
    )
    return [q1, q2]


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned table written by :func:`start_ingest` (committed files only)."""
    return spark.read.parquet(os.path.join(out_dir, "trades")).select(*STREAM_TRADE_COLUMNS)


# ----------------------------------------------------------------------------
# Changelog sink for aggregates in update mode


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch's changed keys once (see :mod:`commits`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commits.write_batch(batch, path, batch_id)
    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema: str, together: list[str]) -> DataFrame:
    """The latest row per key across all committed micro-batches of a changelog.

    Rows with the same ``together``, which are some of the keys, end up in one
    place, so grouping by these next moves nothing.
    """
    log = commits.read_committed(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.repartition(*together).groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def start_monthly_activity(cells: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Running per stock-month totals of on-time rows, into ``out_dir/monthly_activity``.

    The late rows left out are counted per file into ``out_dir/late_rows``.
    """
    on_time = valid_stream(cells).where(~F.col("late"))
    agg = (
        on_time.withWatermark("month_ts", WATERMARK_DELAY)
        .groupBy("stock", "yearmon", "month_ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            F.count_if(F.col("volume") == 0).alias("zero_rows"),
        )
    )
    totals = _run(
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(os.path.join(out_dir, "monthly_activity")))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "monthly_activity")),
        available_now,
    )
    return [totals, start_late_rows(cells, out_dir, checkpoint_dir, available_now)]


MONTHLY_ACTIVITY_SCHEMA = (
    "stock string, yearmon int, month_ts timestamp, n_rows bigint, volume double, amount double, zero_rows bigint"
)


def read_monthly_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per stock and month, over the event times that its rows were counted under."""
    parts = read_changelog(spark, os.path.join(out_dir, "monthly_activity"), ["stock", "yearmon", "month_ts"],
                           MONTHLY_ACTIVITY_SCHEMA, together=["stock", "yearmon"])
    sums = [F.sum(c).alias(c) for c in ("n_rows", "volume", "amount", "zero_rows")]
    return parts.groupBy("stock", "yearmon").agg(*sums)


def start_daily_stock_totals(cells: DataFrame, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running totals of on-time rows per daily event-time window and stock.

    Distinct counts are not available on a stream, so the stream keeps one
    row per (day, stock); the per-day market totals are a batch aggregate
    over those.
    """
    on_time = valid_stream(cells).where(~F.col("late"))
    agg = (
        on_time.withWatermark("day_ts", WATERMARK_DELAY)
        .groupBy(F.window("day_ts", "1 day").alias("w"), "trade_date", "stock")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
        )
        .select(F.col("w.start").alias("day_ts"), "trade_date", "stock", "n_rows", "volume", "amount")
    )
    return _run(
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(os.path.join(out_dir, "daily_stock_totals")))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "daily_stock_totals")),
        available_now,
    )


def read_daily_market_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per trading day: on-time rows, distinct stocks, and summed volume and money."""
    per_stock = read_changelog(
        spark, os.path.join(out_dir, "daily_stock_totals"), ["day_ts", "trade_date", "stock"],
        "day_ts timestamp, trade_date date, stock string, n_rows bigint, volume double, amount double",
        together=["trade_date", "stock"],
    )
    sums = [F.sum(c).alias(c) for c in ("n_rows", "volume", "amount")]
    return per_stock.groupBy("trade_date", "stock").agg(*sums).groupBy("trade_date").agg(
        sums[0], F.count("stock").alias("n_stocks"), *sums[1:]
    )


def start_late_rows(cells: DataFrame, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Count of late rows per landed file, into ``out_dir/late_rows``.

    Each micro-batch writes its own counts once, so no state is kept.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("path", "loaded_at").agg(
            F.count(F.lit(1)).alias("n_late"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        commits.write_batch(counts, os.path.join(out_dir, "late_rows"), batch_id)

    late = valid_stream(cells).where(F.col("late"))
    return _run(
        late.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint_dir, "late_rows")),
        available_now,
    )


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """path, n_late, first_date, last_date and loaded_at of every file with late rows."""
    parts = commits.read_committed(
        spark, os.path.join(out_dir, "late_rows"),
        "path string, loaded_at timestamp_ntz, n_late bigint, first_date date, last_date date",
    )
    return parts.groupBy("path", "loaded_at").agg(
        F.sum("n_late").alias("n_late"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    ).select("path", "n_late", "first_date", "last_date", "loaded_at")
