"""The panel table follows two streams in any order. All rows here are made up."""

from __future__ import annotations

from datetime import datetime

from liquidus.streaming import trade_stream, upsert

LANDED = datetime(2020, 9, 1)


def trades(spark, folder, rows):
    """Land (stock, day, volume) trades."""
    cells = [("LT_1.xlsx", n, s, d, "10", v, v, "1", LANDED) for n, (s, d, v) in enumerate(rows, 2)]
    spark.createDataFrame(cells, trade_stream.CELL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/cells")


def changes(spark, folder, rows):
    """Land (stock, day, shares) capital changes."""
    cells = [("c.xlsx", n, s, d, v, v, LANDED) for n, (s, d, v) in enumerate(rows, 2)]
    spark.createDataFrame(cells, upsert.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/feed")


def run(spark, folder):
    cells, feed = trade_stream.read_landing(spark, f"{folder}/cells"), upsert.read_feed(spark, f"{folder}/feed")
    upsert.start_panel_upsert(cells, feed, f"{folder}/out", f"{folder}/chk").awaitTermination()
    return {(r["stock"], r["yearmon"]): r for r in upsert.read_panel(spark, f"{folder}/out").collect()}


def test_change_after_the_trades_updates_all_months_it_holds_for(spark, tmp_path):
    folder = str(tmp_path)
    trades(spark, folder, [("a", "2020-01-06", "30"), ("a", "2020-02-06", "60"), ("b", "2020-01-06", "9")])
    changes(spark, folder, [("a", "2019-05-06", "10")])
    first = run(spark, folder)
    # The panel ends in February, the last month seen; b has no capital change yet.
    assert {k: r["turn"] for k, r in first.items()} == {("a", 202002): 3.0}

    changes(spark, folder, [("a", "2020-02-03", "20"), ("b", "2020-04-01", "3")])
    second = run(spark, folder)
    assert {k: r["turn"] for k, r in second.items()} == {
        ("a", 202002): 1.5, ("a", 202003): 4.5, ("a", 202004): 4.5, ("b", 202003): None, ("b", 202004): 3.0,
    }
    # A trade of another stock in a later month lets a's last cell in; a alone had no news.
    trades(spark, folder, [("c", "2020-06-08", "1")])
    third = run(spark, folder)
    assert {k[1]: r["turn"] for k, r in third.items() if k[0] == "a"} == {202002: 1.5, 202003: 4.5, 202004: 4.5, 202005: 3.0}
    assert run(spark, folder) == third  # nothing new landed


def test_order_of_streams_and_batches_changes_nothing(spark, tmp_path):
    t = [("a", "2020-01-06", "30"), ("a", "2020-01-07", "0"), ("a", "2020-02-06", "60"), ("b", "2020-01-06", "9"), ("b", "2020-01-06", "9")]
    c = [("a", "2020-02-03", "20"), ("b", "2019-04-01", "3"), ("b", "2020-03-01", None)]
    found = []
    for name, steps in (("trades", (t[:1], t[1:], c)), ("changes", (c[1:], c[:1], t)), ("mixed", (t[2:], c, t[:2]))):
        folder = str(tmp_path / name)
        trades(spark, folder, [])
        changes(spark, folder, [])
        for step in steps:
            (changes if step[0] in c else trades)(spark, folder, step)
            result = run(spark, folder)
        found.append(result)
    assert found[0] and found[0] == found[1] == found[2]
