"""Streams keep every row that the rules let in, whatever arrives first. All trade rows here are made up."""

from __future__ import annotations

from datetime import datetime

from liquidus.streaming import revisions, trade_stream


def land(spark, folder, rows):
    """Write (path, row_no, stkcd, trddt, volume, loaded_at) cells as one landed file."""
    cells = [(p, n, s, d, "10", v, "5", "1", datetime.fromisoformat(t)) for p, n, s, d, v, t in rows]
    spark.createDataFrame(cells, trade_stream.CELL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, start, base):
    started = start(trade_stream.read_landing(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint")
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


def test_future_date_in_first_batch_drops_no_later_row(spark, tmp_path):
    base = str(tmp_path)
    starts = (trade_stream.start_monthly_activity, trade_stream.start_daily_stock_totals)
    land(spark, f"{base}/landing", [("LT_1.xlsx", 2, "000001", "2102-01-05", "7", "2020-02-03"), ("LT_1.xlsx", 3, "000001", "2020-01-06", "1", "2020-02-03")])
    for start in starts:
        run(spark, start, base)
    # A workbook that nobody had listed when the job began, and one in an excluded folder.
    land(spark, f"{base}/landing", [("LT_9.xlsx", 2, "000001", "2020-02-06", "2", "2020-03-03"), ("NewExport/LT_9.xlsx", 2, "000001", "2020-02-06", "2", "2020-03-03")])
    land(spark, f"{base}/landing", [("LT_10.xlsx", 2, "000001", "2020-01-07", "4", "2020-06-03")])
    for start in starts:
        run(spark, start, base)
    monthly = {(r["yearmon"], r["volume"]) for r in trade_stream.read_monthly_activity(spark, f"{base}/out").collect()}
    assert monthly == {(210201, 7.0), (202001, 1.0), (202002, 2.0)}
    daily = {(str(r["trade_date"]), r["n_stocks"], r["volume"]) for r in trade_stream.read_daily_market_totals(spark, f"{base}/out").collect()}
    assert daily == {("2102-01-05", 1, 7.0), ("2020-01-06", 1, 1.0), ("2020-02-06", 1, 2.0)}
    assert [(r["path"], r["n_late"]) for r in trade_stream.read_late_rows(spark, f"{base}/out").collect()] == [("LT_10.xlsx", 1)]


def test_rest_of_a_split_file_is_no_revision_of_its_own_start(spark, tmp_path):
    base = str(tmp_path)
    # One workbook lands in two parts and repeats a stock and day; a later one revises it.
    for rows in (
        [("LT_1.xlsx", 2, "000001", "2020-01-06", "1", "2020-02-03")],
        [("LT_1.xlsx", 3, "000001", "2020-01-06", "2", "2020-02-03")],
        [("LT_2.xlsx", 2, "000001", "2020-01-06", "3", "2020-02-04")],
    ):
        land(spark, f"{base}/landing", rows)
        run(spark, revisions.start_revision_alerts, base)
    alerts = revisions.read_revision_alerts(spark, f"{base}/out").collect()
    assert [(r["path"], r["volume"], r["prev_volume"]) for r in alerts] == [("LT_2.xlsx", 3.0, 2.0)]


def test_alerts_of_a_batch_that_ran_before_are_written_once(spark, tmp_path):
    base = str(tmp_path)
    land(spark, f"{base}/landing", [("LT_1.xlsx", n, "000001", "2020-01-06", str(n), "2020-02-03") for n in (2, 3)])
    run(spark, revisions.start_revision_alerts, base)
    land(spark, f"{base}/landing", [("LT_2.xlsx", 2, "000001", "2020-01-06", "3", "2020-02-04"), ("LT_2.xlsx", 3, "000001", "2020-01-06", "5", "2020-02-04"), ("LT_3.xlsx", 2, "000001", "2020-01-06", "3", "2020-02-05")])
    run(spark, revisions.start_revision_alerts, base)
    # A second start without the stream's own progress sends all files again, as one batch with a number already done.
    started = revisions.start_revision_alerts(trade_stream.read_landing(spark, f"{base}/landing"), f"{base}/out", f"{base}/lost")
    started.awaitTermination()
    alerts = revisions.read_revision_alerts(spark, f"{base}/out").collect()
    assert sorted((r["path"], r["volume"], r["prev_volume"]) for r in alerts) == [("LT_2.xlsx", 5.0, 3.0), ("LT_3.xlsx", 3.0, 5.0)]
