"""Price delay, extended factors and the choice of characteristics against values worked out apart. All rows are made up."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from compare import diff, duck
from liquidus.operators import price_delay, selection
from liquidus.plans import extended


def r_squared(x: np.ndarray, y: np.ndarray) -> float:
    x = np.column_stack([np.ones(len(y)), x])
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - left @ left / ((y - y.mean()) @ (y - y.mean()))


def test_price_delay_equals_two_fits_a_month(spark):
    rng = np.random.default_rng(2)
    monday, n_weeks = date(2015, 1, 5), 190
    news = rng.normal(0, 0.03, n_weeks)
    closed = {40, 41}  # weeks without any price
    price = dict.fromkeys("abcd", 10.0)
    rows, closes = [], {}
    for week in range(n_weeks):
        for stock in price:
            lagged = news[week - 2] if stock == "b" and week > 1 else news[week]
            price[stock] *= float(1 + lagged + rng.normal(0, 0.01))
            if week in closed or (stock == "c" and week % 17 == 3) or (stock == "d" and week > 50):
                continue
            rows += [(stock, monday + timedelta(7 * week), price[stock] * 3), (stock, monday + timedelta(7 * week + 6), price[stock])]
            closes[stock, week] = price[stock]
    rows.append(("a", monday + timedelta(7 * 40), 0.0))
    open_weeks = [w for w in range(n_weeks) if w not in closed]
    rets = {
        (s, k): closes[s, w] / closes[s, open_weeks[k - 1]] - 1
        for k, w in enumerate(open_weeks) for s in price if k and (s, w) in closes and (s, open_weeks[k - 1]) in closes
    }
    market = {k: np.mean([r for (_, i), r in rets.items() if i == k]) for k in range(1, len(open_weeks))}
    months = {k: (d := monday + timedelta(7 * w + 6)).year * 12 + d.month - 1 for k, w in enumerate(open_weeks)}
    expected = {}
    for stock in price:
        for month in {months[k] for s, k in rets if s == stock}:
            used = [k for s, k in rets if s == stock and k >= 5 and month - 35 <= months[k] <= month]
            if len(used) >= 52:
                x, y = np.array([[market[k - i] for i in range(5)] for k in used]), np.array([rets[stock, k] for k in used])
                expected[stock, month // 12 * 100 + month % 12 + 1] = (1 - r_squared(x[:, :1], y) / r_squared(x, y), len(used))

    days = spark.createDataFrame(rows, "stock string, trade_date date, price double").repartition(4)
    found = {(r["stock"], r["yearmon"]): (r["delay"], r["n_weeks"]) for r in price_delay.price_delay(price_delay.weekly_closes(days)).collect()}
    assert found.keys() == expected.keys() and {s for s, _ in found} == set("abc")
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-9)
    assert found["b", 201806][0] > 0.5 > found["a", 201806][0]
    assert price_delay.price_delay(price_delay.weekly_closes(days.where("false"))).isEmpty()


def test_price_delay_leaves_out_stocks_without_movement(spark):
    days = [("a", date(2015, 1, 5) + timedelta(7 * w), 5.0) for w in range(80)]
    closes = price_delay.weekly_closes(spark.createDataFrame(days, "stock string, trade_date date, price double"))
    assert price_delay.price_delay(closes).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_extended_factors_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = extended.extended_factors(spark, path).drop("pricedelay")
    problems = diff(found, duck(path), extended.EXTENDED_FACTORS_WITHOUT_DELAY_SQL)
    assert not problems, "\n".join(problems)


FEATURES = ("twin", "signal", "noise", "flat", "other")


def test_selection_equals_rounds_of_monthly_fits(spark):
    rng = np.random.default_rng(4)
    rows = []
    for month in range(202001, 202013):
        for _ in range(12 if month == 202005 else 40):
            a, b, c, d = rng.uniform(-1, 1, 4)
            rows.append((month, a, b, c, 0.5, d, 0.3 * b - 0.2 * d + rng.normal(0, 0.05)))
    table = np.array(rows)
    remaining, expected = sorted(FEATURES), {}
    for number in range(1, 6):
        fits = {c: [] for c in remaining}
        for month in np.unique(table[:, 0]):
            part = table[table[:, 0] == month]
            used = [c for c in remaining if c != "flat"]
            if len(part) >= len(used) + 11:
                x = np.column_stack([np.ones(len(part)), *(part[:, FEATURES.index(c) + 1] for c in used)])
                for c, value in zip(used, np.linalg.lstsq(x, part[:, -1], rcond=None)[0][1:]):
                    fits[c].append(value)
        t = {c: np.mean(v) / (np.std(v, ddof=1) / len(v) ** 0.5) if v else None for c, v in fits.items()}
        weakest = min(remaining, key=lambda c: abs(t[c] or 0))
        ends = abs(t[weakest] or 0) >= 3
        for c in remaining if ends else [weakest]:
            expected[c] = (ends, None if ends else number, len(fits[c]), np.mean(fits[c]) if fits[c] else None, t[c])
        if ends:
            break
        remaining.remove(weakest)

    schema = "yearmon int, " + ", ".join(f"{c} double" for c in FEATURES) + ", next_ret double"
    panel = spark.createDataFrame([(r[0], *map(float, r[1:])) for r in rows] + [(202001, 1.0, 1.0, 1.0, 9.0, 1.0, None)], schema).repartition(3)
    found = {r["characteristic"]: tuple(r)[1:] for r in selection.select_characteristics(selection.monthly_products(panel, FEATURES), FEATURES).collect()}
    assert found.keys() == expected.keys() == set(FEATURES)
    for c, values in expected.items():
        assert found[c][:3] == values[:3]
        assert found[c][3:] == (pytest.approx(values[3]), pytest.approx(values[4]))
    assert found["flat"] == (False, 1, 0, None, None) and found["signal"][0] and found["other"][0]


def test_selection_without_rows_keeps_nothing(spark):
    empty = spark.createDataFrame([], "yearmon int, a double, b double, next_ret double")
    found = selection.select_characteristics(selection.monthly_products(empty, ("b", "a")), ("b", "a")).collect()
    assert [tuple(r) for r in found] == [("a", False, 1, 0, None, None), ("b", False, 2, 0, None, None)]
