"""Days and months of made-up trade rows: how they are figured, and how little is moved and held for it."""

from __future__ import annotations

import os
import re
from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from liquidus.operators import characteristics, cleaning, cross_section, dedup, distributions, factors, industry
from liquidus.plans.characteristics import further_base_factors
from liquidus.session import ensure_checkpoint_dir
from liquidus.streaming import commits, revisions, trade_stream

ROWS = "stock string, trade_date date, yearmon int, price double, volume double, amount double, trdsta string, path string, row_no long, loaded_at timestamp_ntz"


def row(stock: str, day: date, volume: float, path: str = "a", landed: int = 1) -> tuple:
    return stock, day, day.year * 100 + day.month, 2.0, volume, 10 * volume, "1", path, 1, datetime(2021, 1, landed)


@pytest.fixture(scope="module")
def trades(spark):
    days = [("a", date(2020, 1, 2), 3.0), ("a", date(2020, 1, 3), 0.0), ("a", date(2020, 2, 3), 7.0), ("b", date(2020, 1, 2), 5.0)]
    return spark.createDataFrame([row(*d) for d in days] + [row("a", date(2020, 1, 2), 4.0, "b", 2)], ROWS)


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_last_day_carries_the_figures_of_all_the_months_rows(trades):
    days = factors.with_month_sums(dedup.stock_days(trades))
    found = factors.monthly_figures(days.where("month is not null").select("stock", "yearmon", "month.*"))
    expected = {(r["stock"], r["yearmon"]): r for r in factors.monthly_activity(trades).collect()}
    assert found.count() == len(expected) == 3
    for r in found.collect():
        assert r.asDict() == {k: v if v is None else pytest.approx(v) for k, v in expected[r["stock"], r["yearmon"]].asDict().items()}


def test_days_and_months_come_from_one_shuffle_of_the_rows(trades):
    days = factors.with_month_sums(dedup.stock_days(trades))
    assert len(shuffles(days)) == 1
    assert len(shuffles(dedup.stock_days(trades).groupBy("stock", "yearmon").count())) == 1


def test_sorts_run_in_as_many_parts_as_the_session_asks_for(spark, trades):
    notices = spark.createDataFrame([], "notice_id long, stkcd string, announced date, exdt date, cash double, bonus double")
    prices = distributions.adjusted_prices(trades.select("stock", "trade_date", "price").distinct(), notices)
    for df in (dedup.latest_trade_per_day(trades), dedup.stock_days(trades), prices):
        assert "REPARTITION_BY_NUM" in shuffles(df)[0]


def test_large_tables_are_cut_into_more_parts(spark, trades):
    notices = spark.createDataFrame([], "notice_id long, stkcd string, announced date, exdt date, cash double, bonus double")
    prices = distributions.adjusted_prices(trades.select("stock", "trade_date", "price").distinct(), notices, 10_000_000)
    for df in (dedup.latest_trade_per_day(trades, 10_000_000), dedup.stock_days(trades, 10_000_000), prices):
        assert ", 40), REPARTITION_BY_NUM" in shuffles(df)[0]


def test_last_rows_of_files_are_compared_where_they_were_picked(trades):
    in_order = Window.partitionBy("stock", "trade_date").orderBy("loaded_at", "path")
    assert len(shuffles(revisions.last_rows(trades).withColumn("before", F.lag("volume").over(in_order)))) == 1


def test_month_figures_need_no_daily_rows_in_order_of_a_whole_stock(spark, trades, tmp_path):
    days = dedup.latest_trade_per_day(trades)
    characteristics.with_price_before(days).write.parquet(str(tmp_path / "days"))
    figures = characteristics.month_figures(spark.read.parquet(str(tmp_path / "days")))
    plan = figures._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.search(r"Sort \[stock#\d+ ASC NULLS FIRST, trade_date", plan)
    found = {(r["stock"], r["yearmon"]): (r["n_days"], r["n"]) for r in figures.collect()}
    assert found == {("a", 202001): (2, 1), ("a", 202002): (1, 1), ("b", 202001): (1, 0)}


def hash_shuffles(df) -> list[str]:
    return [line for line in shuffles(df) if "hashpartitioning" in line]


def test_ranks_are_moved_twice_and_end_up_by_stock(spark):
    rows = [("a", 202001, 3.0, None, "x"), ("b", 202001, 1.0, 5.0, None), ("c", 202001, 3.0, None, "y"), ("a", 202002, None, None, "z")]
    panel = spark.createDataFrame(rows, "stock string, yearmon int, p double, q double, section string")
    scaled = cross_section.scaled_by_rank(panel, ("p", "q"), ("stock", "yearmon", "section"))
    assert len(hash_shuffles(scaled.repartition("stock"))) == 2
    assert sorted(map(tuple, scaled.collect())) == [
        ("a", 202001, "x", 0.5, None), ("a", 202002, "z", None, None), ("b", 202001, None, -1.0, 0.0), ("c", 202001, "y", 0.5, None),
    ]


def test_panel_rows_stay_in_place_for_their_industry(spark):
    classes = spark.createDataFrame([("A01", "A"), ("B02", "B")], "indcd string, section string")
    links = [("a", date(2020, 1, 31), " a01"), ("a", date(2020, 1, 31), "B02"), ("a", date(2020, 3, 1), "A01"), ("b", date(2020, 2, 1), "B02"), ("c", None, "A01"), ("c", date(2019, 1, 1), "?")]
    links = spark.createDataFrame(links, "stkcd string, effective date, indcd string")
    panel = spark.createDataFrame([(s, m, 1.0 if s == "a" else 2.0) for s in "abcd" for m in (202001, 202002, 202003)], "stock string, yearmon int, mom12m double")
    classed = industry.with_class(panel.repartition("stock"), links, classes)
    assert sum("yearmon" in line or "REPARTITION" in line for line in hash_shuffles(classed)) == 1  # the one asked for here
    found = {(r["stock"], r["yearmon"]): r["indcd"] for r in classed.collect()}
    assert found == {
        ("a", 202001): "B02", ("a", 202002): "B02", ("a", 202003): "A01", ("b", 202001): None, ("b", 202002): "B02", ("b", 202003): "B02",
        **{("c", m): "A01" for m in (202001, 202002, 202003)}, **{("d", m): None for m in (202001, 202002, 202003)},
    }
    means = characteristics.with_industry_momentum(classed)
    assert {r["stock"]: r["indmom"] for r in means.where("yearmon = 202002").collect()} == {"a": 1.5, "b": 1.5, "c": 2.0, "d": None}


def test_daily_market_totals_move_the_written_rows_once(spark, tmp_path):
    """The second batch holds newer totals of one stock and day."""
    path, schema = str(tmp_path / "daily_stock_totals"), "day_ts timestamp, trade_date date, stock string, n_rows bigint, volume double, amount double"
    day = date(2020, 1, 2)
    for number, rows in enumerate([[("a", 1, 2.0, 3.0), ("b", 1, 5.0, None)], [("a", 2, 4.0, 6.0)]]):
        commits.write_batch(spark.createDataFrame([(datetime(2020, 1, 2), day, *r) for r in rows], schema), path, number)
    totals = trade_stream.read_daily_market_totals(spark, str(tmp_path))
    assert sum("stock" in line for line in hash_shuffles(totals)) == 1
    assert [r.asDict() for r in totals.collect()] == [{"trade_date": day, "n_rows": 3, "n_stocks": 2, "volume": 9.0, "amount": 6.0}]


def test_cells_stay_in_place_however_long_the_list_of_workbooks(spark):
    cells = [("LT1.xlsx", "a"), ("LT1.xlsx", "b"), ("LT2.xlsx", "not listed"), ("N/LT3.xlsx", "not to be read"), (None, "without a file")]
    listing = spark.createDataFrame([(p, 1, None) for p in ("LT1.xlsx", "N/LT3.xlsx", "LT4.xlsx")], "path string, bytes long, modified timestamp_ntz")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = cleaning.cells_of_read_files(spark.createDataFrame(cells, "path string, stkcd string"), listing)
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in next(line for line in plan.splitlines() if "Join" in line)
        assert sorted(r["stkcd"] for r in read.collect()) == ["a", "b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_industry_means_and_ranks_move_the_rows_of_a_month_once(spark):
    rows = [("a", 202001, 1.0, "A01"), ("b", 202001, 3.0, "A01"), ("c", 202001, None, "B02"), ("d", 202001, 5.0, None)]
    panel = spark.createDataFrame(rows, "stock string, yearmon int, mom12m double, indcd string")
    ranked = cross_section.scaled_by_rank(characteristics.with_industry_momentum(panel), ("mom12m", "indmom"))
    assert len(hash_shuffles(ranked)) == 1
    assert sorted(map(tuple, ranked.collect())) == [
        ("a", 202001, -1.0, 0.0), ("b", 202001, 0.0, 0.0), ("c", 202001, None, None), ("d", 202001, 1.0, None),
    ]


def test_further_factors_write_nothing_but_the_days(spark, tmp_path):
    """Trades and capital changes are made up: one stock with a close in each of 14 months."""
    months, landed = [(2020 + m // 12, m % 12 + 1) for m in range(14)], datetime(2021, 6, 1)
    cells = [("LT1.xlsx", i, "000001", f"{y}-{m:02d}-03", str(2 ** i), "10", "20", "1", landed) for i, (y, m) in enumerate(months)]
    for name, rows, schema in (
        ("trade_cells", cells, "path string, row_no long, stkcd string, trddt string, prccls string, tolstknum string, tolstknva string, trdsta string, loaded_at timestamp_ntz"),
        ("workbook_files", [("LT1.xlsx", 1, landed)], "path string, bytes long, modified timestamp_ntz"),
        ("capchg_cells", [("c.xlsx", 2, "000001", "2020-01-01", "100", "100")], "path string, row_no long, stkcd string, shrchgdt string, nshra string, nshrttl string"),
        ("stock_industry", [("000001", "A01", date(2020, 1, 1))], "stkcd string, indcd string, effective date"),
        ("industry_classes", [("A01", "A")], "indcd string, section string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = {r["yearmon"]: r for r in further_base_factors(spark, str(tmp_path)).collect()}
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["stock_days"]
    assert found[202102]["chmom"] == 0.0 and found[202102]["chcsho"] == 0.0 and found[202102]["indmom"] == 2.0**11 - 1
