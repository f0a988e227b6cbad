"""Alerts for trade rows that revise values already seen for the same stock and day.

Files land in (loaded_at, path) order. For a valid row, the predecessor is
the row of the same stock and day in the latest earlier file (its greatest
row number if that file has several). A row whose price, volume or money
differs from its predecessor's is a revision.

Each micro-batch first adds the last row of every stock, day and file to a log
by month. Its own rows are then compared with the file before theirs in that log,
of which only the months in the batch are read. A stock and day with very many
rows is thus reduced to one row a file before it is brought together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liquidus.operators import cleaning
from liquidus.streaming.commits import read_committed, write_batch
from liquidus.streaming.trade_stream import classified_stream

ALERT_SCHEMA = (
    "path string, row_no long, stock string, trade_date date, volume double, amount double, "
    "prev_volume double, prev_amount double"
)
LAST_ROWS_SCHEMA = (
    "stock string, trade_date date, loaded_at timestamp_ntz, path string, row_no long, "
    "price double, volume double, amount double, yearmon int"
)
_FILE = ("stock", "trade_date", "loaded_at", "path")
_LAST = ("row_no", "price", "volume", "amount")


def last_rows(rows: DataFrame) -> DataFrame:
    """The row with the greatest number of each stock, day and file, with its month.

    Rows are brought together by stock and day, as :func:`revision_alerts` needs them, so that they move once.
    """
    last = rows.repartition("stock", "trade_date").groupBy(*_FILE, "yearmon").agg(F.max(F.struct(*_LAST)).alias("last"))
    return last.select(*_FILE, "last.*", "yearmon")


def revision_alerts(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """The ``rows`` that differ from the file before theirs; ``ends`` holds the :func:`last_rows` of all files so far."""
    in_order = Window.partitionBy("stock", "trade_date").orderBy("loaded_at", "path")
    before = F.lag(F.struct("price", "volume", "amount")).over(in_order)
    files = ends.select(*_FILE, before.alias("prev")).where("prev is not null")
    changed = F.lit(False)
    for c in ("price", "volume", "amount"):
        changed = changed | (F.col(c) != F.col(f"prev.{c}"))
    return rows.join(files, list(_FILE)).where(changed).select(
        "path", "row_no", "stock", "trade_date", "volume", "amount",
        F.col("prev.volume").alias("prev_volume"), F.col("prev.amount").alias("prev_amount"),
    )


def revision_alerts_batch(valid: DataFrame) -> DataFrame:
    """The alerts over a whole table of valid rows (with ``loaded_at``)."""
    return revision_alerts(valid, last_rows(valid))


def _alert(rows: DataFrame, batch_id: int, out_dir: str) -> None:
    spark, log = rows.sparkSession, os.path.join(out_dir, "revision_log")
    rows.persist()
    write_batch(last_rows(rows), log, batch_id, lambda df, path: df.write.partitionBy("yearmon").parquet(path))
    months = [r["yearmon"] for r in rows.select("yearmon").distinct().collect()]  # one number a month
    seen = read_committed(spark, log, LAST_ROWS_SCHEMA).where((F.col("batch_id") <= batch_id) & F.col("yearmon").isin(months))
    # The parts of a file that is split over batches count as one.
    write_batch(revision_alerts(rows, last_rows(seen)), os.path.join(out_dir, "revision_alerts"), batch_id)
    rows.unpersist()


def start_revision_alerts(cells: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Write revision alerts of landing files to ``out_dir/revision_alerts``, each once."""
    valid = cleaning.valid_trades(classified_stream(cells)).select(*_FILE, *_LAST, "yearmon")
    writer = valid.writeStream.foreachBatch(lambda batch, batch_id: _alert(batch, batch_id, out_dir)).option(
        "checkpointLocation", os.path.join(checkpoint_dir, "revision_alerts")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_revision_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed(spark, os.path.join(out_dir, "revision_alerts"), ALERT_SCHEMA).drop("batch_id")
