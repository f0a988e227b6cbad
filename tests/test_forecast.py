"""Return forecasts and their inputs against values worked out apart. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from liquidus.operators import characteristics, forecast

FEATURES = ("a", "b")


def panel_rows(seed: int = 5) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for year in range(2018, 2022):
        for month in range(1, 13):
            for stock in range(6):
                a, b = rng.uniform(-1, 1, 2)
                ret = None if rng.random() < 0.2 else 0.1 + 0.5 * a - 0.2 * b + rng.normal(0, 0.01)
                rows.append((f"{stock:06d}", year * 100 + month, float(a), float(b), None if ret is None else float(ret)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "stock string, yearmon int, a double, b double, next_ret double").repartition(5)


def expected(rows, year):
    """The penalised fit to all rows whose return month lies before the year."""
    train = [r for r in rows if r[4] is not None and r[1] < (year - 1) * 100 + 12]
    x = np.array([[1.0, r[2], r[3]] for r in train])
    y = np.array([r[4] for r in train])
    return len(train), np.linalg.solve(x.T @ x + np.diag([0.0, 1.0, 1.0]), x.T @ y)


def test_each_year_is_forecast_from_all_earlier_returns(spark):
    rows = panel_rows()
    found = forecast.walk_forward_forecasts(frame(spark, rows), FEATURES).collect()
    assert len(found) == sum(r[1] >= 201901 for r in rows)  # nothing is known before the first year
    given = {(r[0], r[1]): r for r in rows}
    for row in found:
        n, fit = expected(rows, row["yearmon"] // 100)
        _, _, a, b, ret = given[row["stock"], row["yearmon"]]
        assert row["n_train"] == n and row["next_ret"] == ret
        assert row["forecast"] == pytest.approx(fit @ [1.0, a, b])


def test_later_returns_leave_forecasts_alone(spark):
    rows = panel_rows()
    # The row of December 2019 has its return in January 2020.
    changed = [r if r[1] < 201912 or r[4] is None else (*r[:4], r[4] + 7.0) for r in rows]
    old, new = (
        {(r["stock"], r["yearmon"]): r["forecast"] for r in forecast.walk_forward_forecasts(frame(spark, x), FEATURES).collect()}
        for x in (rows, changed)
    )
    assert all(new[k] == pytest.approx(v, abs=1e-12) for k, v in old.items() if k[1] < 202101)
    assert any(abs(new[k] - v) > 0.1 for k, v in old.items() if k[1] >= 202101)


def test_year_without_panel_rows_still_counts_as_earlier(spark):
    rows = [("x", 201801, 1.0, 0.0, 0.5), ("x", 202003, 1.0, 0.0, None)]
    found = forecast.walk_forward_forecasts(frame(spark, rows), FEATURES).collect()
    assert [(r["yearmon"], r["n_train"]) for r in found] == [(202003, 1)]
    assert forecast.walk_forward_forecasts(frame(spark, []), FEATURES).isEmpty()


def test_accuracy_is_measured_against_a_forecast_of_zero(spark):
    rows = [("x", 201901, 0.2, 0.1), ("x", 201902, 0.0, -0.2), ("x", 201903, 9.0, None), ("x", 202001, 0.3, 0.0)]
    found = forecast.out_of_sample_accuracy(spark.createDataFrame(rows, "stock string, yearmon int, forecast double, next_ret double")).collect()
    assert {r["year"]: (r["n"], r["r2"]) for r in found} == {2019: (2, pytest.approx(1 - 0.05 / 0.05)), 2020: (1, None)}


def test_long_returns_need_every_month(spark):
    """One stock with a close of 100 growing by 1 % a month for 37 months, another missing one month."""
    days, monthly, spine = [], [], []
    for m in range(38):
        ym = (2018 + m // 12) * 100 + m % 12 + 1
        for stock in ("a", "b"):
            spine.append((stock, ym, m))
            if stock == "a" or m != 20:
                days.append((stock, ym, 100 * 1.01**m))
                monthly.append((stock, ym, 1, 5.0, 5.0, 0))
    days = spark.createDataFrame(days, "stock string, yearmon int, price double").selectExpr(
        "*", "make_date(yearmon div 100, yearmon % 100, 5) as trade_date", "5D as volume", "5D as amount"
    )
    monthly = spark.createDataFrame(monthly, "stock string, yearmon int, n_rows bigint, volume double, amount double, zero_rows bigint").selectExpr(
        "*", "2D as sd_amount", "3D as sd_volume"
    )
    spine = spark.createDataFrame(spine, "stock string, yearmon int, month_id int")
    changes = [(s, 201801, "2018-01-02", 50.0 if s == "a" else None, "p", 2) for s in "ab"] + [("a", 202006, "2020-06-01", 75.0, "p", 3)]
    changes = spark.createDataFrame(changes, "stock string, yearmon int, day string, shares double, path string, row_no bigint").selectExpr(
        "*", "to_date(day) as change_date"
    )
    found = {(r["stock"], r["yearmon"]): r for r in characteristics.raw_characteristics(spine, monthly, days, changes).collect()}
    last = found["a", 202102]  # month 37: the first return is that of month 1
    assert last["mom36m"] == pytest.approx(1.01**24 - 1)
    assert last["mom12m"] == pytest.approx(1.01**11 - 1)
    assert last["chmom"] == pytest.approx(0.0)
    assert last["chcsho"] == pytest.approx(0.5)
    assert last["next_ret"] is None and found["a", 202101]["next_ret"] == pytest.approx(0.01)
    assert found["a", 202012]["mom36m"] is None
    assert found["b", 202102]["mom36m"] is None and found["b", 202102]["chcsho"] is None
    # b has no close in September 2019, so the next month's return spans two months.
    assert found["b", 202008]["mom12m"] is None and found["b", 202009]["mom12m"] == pytest.approx(1.01**12 - 1)
