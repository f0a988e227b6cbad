"""Missing trade days and panel releases on made-up rows."""

from __future__ import annotations

from datetime import date

from liquidus.operators.completeness import missing_trade_days
from liquidus.operators.releases import panel_changes
from liquidus.plans import panel


def test_gaps_are_counted_per_month_between_first_and_last_row(spark):
    market = [date(2020, 1, 30), date(2020, 1, 31), date(2020, 2, 3), date(2020, 2, 4), date(2020, 3, 2), date(2020, 3, 3)]
    rows = [("full", d) for d in market] + [("gap", market[1]), ("gap", market[5]), ("late", market[3]), ("late", market[4])]
    days = spark.createDataFrame(rows, "stock string, trade_date date")
    found = sorted(tuple(r) for r in missing_trade_days(days).collect())
    # No row in all of February, and one of two expected days in March.
    assert found == [("gap", 202002, 2, 2, market[2], market[3]), ("gap", 202003, 2, 1, market[4], market[4])]
    assert missing_trade_days(days.limit(0)).isEmpty()


def test_releases_differ_where_cells_do(spark):
    schema = "stock string, yearmon int, dolvol double, turn double, zero bigint, std_dolvol double, std_turn double"
    old = [("same", 1, 1.0, None, 2, 1e9, 0.0), ("gone", 1, 1.0, 1.0, 1, 1.0, 1.0), ("null", 1, None, 1.0, 1, 1.0, 1.0), ("moved", 1, 1.0, 1.0, 1, 1.0, 1.0)]
    new = [("same", 1, 1.0, None, 2, 1e9 + 1, 0.0), ("new", 1, 1.0, 1.0, 1, 1.0, 1.0), ("null", 1, 0.0, 1.0, 1, 1.0, 1.0), ("moved", 1, 1.0, 1.0, 2, 1.0, 1.0)]
    found = panel_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {r["stock"]: r["change"] for r in found} == {"gone": "removed", "new": "added", "null": "changed", "moved": "changed"}
    gone = next(r for r in found if r["stock"] == "gone")
    assert gone["old_zero"] == 1 and gone["new_zero"] is None


def test_panel_known_after_the_last_landing_is_the_panel(spark, sf0001):
    whole, known = panel.factor_panel_frame(spark, sf0001), panel.point_in_time_factor_panel(spark, sf0001, "2100-01-01 00:00:00")
    assert panel_changes(whole, known).isEmpty()
