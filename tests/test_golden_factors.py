"""Hand-computed factor values on a tiny panel, for both presets.

Three stocks trade over January to May 2020. Stock 000001 has two rows in
January, a zero-volume day in February, a single March row, an April month
without any capital change and two May changes whose file order and date
order disagree. Stock 000003 never appears in the capital-change table, and
000004 has a change but no trades.
"""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from liquidus.operators import as_coded as coded
from liquidus.operators import calendar, factors, shares

# Made-up trades and capital changes for the test.
TRADES = [
    ("000001", date(2020, 1, 2), 10.0, 100.0, 1000.0),
    ("000001", date(2020, 1, 3), 10.0, 300.0, 3000.0),
    ("000001", date(2020, 2, 3), 10.0, 0.0, 0.0),
    ("000001", date(2020, 2, 4), 10.0, 200.0, 2000.0),
    ("000001", date(2020, 3, 2), 10.0, 400.0, 4000.0),
    ("000001", date(2020, 4, 1), 10.0, 700.0, 7000.0),
    ("000001", date(2020, 5, 6), 10.0, 50.0, 500.0),
    ("000002", date(2020, 1, 2), 20.0, 50.0, 1000.0),
    ("000003", date(2020, 1, 2), 5.0, 10.0, 50.0),
]

CHANGES = [
    (2, "000001", date(2020, 1, 10), 1000.0),
    (3, "000002", date(2020, 2, 14), 500.0),
    (4, "000002", date(2020, 3, 16), 800.0),
    (5, "000001", date(2020, 5, 20), 2000.0),
    (6, "000001", date(2020, 5, 6), 1500.0),
    (7, "000004", date(2020, 1, 15), 300.0),
]


@pytest.fixture(scope="module")
def frames(spark):
    trades = spark.createDataFrame(
        [
            (s, d, p, v, a, "1", "LT_2020.xlsx", i, d.year * 100 + d.month, datetime(2020, 6, 1))
            for i, (s, d, p, v, a) in enumerate(TRADES)
        ],
        "stock string, trade_date date, price double, volume double, amount double, trdsta string, "
        "path string, row_no long, yearmon int, loaded_at timestamp_ntz",
    )
    changes = spark.createDataFrame(
        [(s, d, sh, None, "TRD_Capchg.xlsx", seq, d.year * 100 + d.month) for seq, s, d, sh in CHANGES],
        "stock string, change_date date, shares double, total_shares double, path string, row_no long, "
        "yearmon int",
    )
    return trades, changes


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        return a == b if math.isinf(a) or math.isinf(b) else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def test_corrected_panel(spark, frames):
    trades, changes = frames
    monthly = factors.monthly_activity(trades)
    axis = calendar.calendar_axis(spark, monthly, changes)
    spine = calendar.panel_spine(calendar.panel_stocks(changes), axis)
    panel = factors.factor_panel(factors.factor_cells(spine, monthly, changes))
    got = _rows(panel, ["stock", "yearmon", *factors.FACTORS])
    expected = [
        ("000001", 202001, None, None, None, 1414.213562, 0.141421),
        ("000001", 202002, None, 0.4, 0, 1414.213562, 0.141421),
        ("000001", 202003, 8.294050, 0.6, 1, None, None),
        ("000001", 202004, 7.600902, 1.0, 0, None, None),
        ("000001", 202005, 8.294050, 0.65, 0, None, None),
        ("000002", 202002, None, 0.1, 0, None, None),
        ("000002", 202003, 6.907755, 0.0625, None, None, None),
        ("000002", 202004, None, 0.0625, None, None, None),
    ]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_as_coded_table(spark, frames):
    trades, changes = frames
    monthly = factors.monthly_activity(trades)
    axis = calendar.observed_axis(changes)
    spine = calendar.panel_spine(calendar.panel_stocks(changes), axis)
    cells = coded.turnover_cells(spine, coded.monthly_on_axis(monthly, axis),
                                 shares.monthly_shares_last_in_file(changes))
    table = coded.factor_table(cells, trades, axis)
    cols = ["stock", "yearmon", "dolvol", "turn", "zero", "std_dolvol", "std_turn", "n_copies"]
    got = sorted(_rows(table, cols), key=lambda r: (r[0], r[1], str(r[2])))
    inf = float("inf")
    expected = [
        ("000001", 202001, 6.907755, 0.0, 2, 141.421356, 1414.213562, 1),
        ("000001", 202001, 8.006368, 0.0, 2, 141.421356, 1414.213562, 1),
        ("000001", 202002, -inf, inf, 2, 141.421356, 1414.213562, 1),
        ("000001", 202002, 7.600902, inf, 2, 141.421356, 1414.213562, 1),
        ("000001", 202003, 8.294050, inf, 1, 0.0, 0.0, 4),
        ("000001", 202005, 6.214608, 0.666667, 1, 0.0, 0.0, 4),
        ("000002", 202001, 6.907755, 0.0, 1, 0.0, 0.0, 1),
        ("000002", 202002, 0.0, 0.1, 0, 0.0, 0.0, 1),
        ("000002", 202003, 0.0, 0.0625, 0, 0.0, 0.0, 1),
        ("000002", 202005, 0.0, inf, 0, 0.0, 0.0, 1),
    ]
    expected = sorted(expected, key=lambda r: (r[0], r[1], str(r[2])))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
    assert sum(r[-1] for r in got) == 16


def test_nan_flag_row_survives(spark, frames):
    trades, changes = frames
    monthly = factors.monthly_activity(trades)
    axis = calendar.observed_axis(changes)
    spine = calendar.panel_spine(calendar.panel_stocks(changes), axis)
    cells = coded.turnover_cells(spine, coded.monthly_on_axis(monthly, axis),
                                 shares.monthly_shares_last_in_file(changes))
    rows = coded.factor_table(cells, trades, axis).where("stock = '000001' AND yearmon = 202002").collect()
    assert any(math.isinf(r["dolvol"]) and r["dolvol"] < 0 and math.isinf(r["turn"]) for r in rows)


def test_shares_carry_forward_and_latest_by_date(spark, frames):
    _, changes = frames
    monthly = factors.monthly_activity(frames[0])
    axis = calendar.calendar_axis(spark, monthly, changes)
    spine = calendar.panel_spine(calendar.panel_stocks(changes), axis)
    eff = {(r["stock"], r["yearmon"]): r["shares"] for r in shares.shares_in_effect(spine, changes).collect()}
    assert eff[("000001", 202004)] == 1000.0
    assert eff[("000001", 202005)] == 2000.0
    assert eff[("000002", 202001)] is None
    last = {(r["stock"], r["yearmon"]): r["shares"] for r in shares.monthly_shares_last_in_file(changes).collect()}
    assert last[("000001", 202005)] == 1500.0
