"""Adjusted prices, the market index and the backtest on small made-up rows."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from liquidus.operators import backtest, distributions, market_index

DAYS = "stock string, trade_date date, price double"
NOTICES = "notice_id long, stkcd string, announced date, exdt date, cash double, bonus double"


def day(n: int) -> date:
    return date(2020, 6, n)


def test_prices_count_dividends_and_bonus_shares(spark):
    days = spark.createDataFrame([("a", day(1), 10.0), ("a", day(3), 9.0), ("a", day(4), 0.0), ("a", day(5), 4.0), ("b", day(1), 5.0)], DAYS)
    notices = spark.createDataFrame(
        [
            (1, "a", day(1), day(2), 50.0, None),  # corrected by the next
            (2, "a", day(2), day(2), 10.0, None),  # 1 a share, on the 3rd
            (3, "a", day(2), day(2), 10.0, None),  # sent twice
            (4, "a", day(1), day(4), None, 10.0),  # one new share each; the 4th has no price
            (5, "a", day(1), day(9), 10.0, None),  # after the last day
            (6, "a", day(1), None, 10.0, None),
            (7, "b", day(1), day(1), 10.0, None),  # nothing is known before the first day
            (8, "c", day(1), day(1), 10.0, None),
            (9, None, day(1), day(1), 10.0, None),
        ],
        NOTICES,
    )
    found = {(r["stock"], r["trade_date"].day): r for r in distributions.adjusted_prices(days, notices).collect()}
    assert {k: r["factor"] for k, r in found.items()} == {("a", 1): pytest.approx(0.45), ("a", 3): 0.5, ("a", 5): 1.0, ("b", 1): 1.0}
    assert found["a", 1]["total_ret"] is None and found["b", 1]["total_ret"] is None
    assert found["a", 3]["total_ret"] == pytest.approx(0.0)
    assert found["a", 5]["total_ret"] == pytest.approx(-1 / 9)


@pytest.mark.parametrize("cash,bonus", [(-1.0, None), (100.0, None), (float("nan"), None), (None, float("inf")), (5.0, -20.0)])
def test_impossible_distributions_change_nothing(spark, cash, bonus):
    days = spark.createDataFrame([("a", day(1), 10.0), ("a", day(3), 9.0)], DAYS)
    notices = spark.createDataFrame([(1, "a", None, day(3), cash, bonus)], NOTICES)
    assert {r["factor"] for r in distributions.adjusted_prices(days, notices).collect()} == {1.0}
    assert distributions.adjusted_prices(days.where("false"), notices).isEmpty()


def test_index_holds_the_large_among_the_liquid(spark):
    # By money traded: a, b, c are the liquid half of five; a and c are the two largest of them.
    traded, value = {"a": 50.0, "b": 40.0, "c": 30.0, "d": 20.0, "e": 10.0}, {"a": 3.0, "b": 1.0, "c": 2.0, "d": 9.0, "e": 9.0}
    days = spark.createDataFrame([(s, 201912, x) for s, x in traded.items()], "stock string, yearmon int, amount double")
    values = spark.createDataFrame([(s, m, x) for s, x in value.items() for m in (201912, 202001)], "stock string, yearmon int, market_value double")
    rets = [("a", date(2020, 1, 2), 0.1), ("c", date(2020, 1, 2), -0.05), ("d", date(2020, 1, 2), 5.0), ("c", date(2020, 2, 3), 0.5), ("a", date(2020, 2, 3), None), ("a", date(2020, 7, 1), 0.1)]
    rows = market_index.market_index(days, values, spark.createDataFrame(rets, "stock string, trade_date date, total_ret double"), 2).orderBy("trade_date").collect()
    assert [(r["trade_date"], r["n_members"]) for r in rows] == [(date(2020, 1, 2), 2), (date(2020, 2, 3), 1)]
    assert [r["level"] for r in rows] == pytest.approx([1040.0, 1560.0])


def test_backtest_equals_a_walk_through_the_months(spark):
    rng = np.random.default_rng(3)
    sizes = {202011: 25, 202012: 10, 202101: 9, 202102: 31, 202103: 20}  # January has too few stocks
    rows = [(f"s{i:02d}", m, float(rng.integers(0, 8)), float(rng.normal(0, 0.1))) for m, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([*rows, ("x", 202012, 9.0, None)], "stock string, yearmon int, forecast double, next_ret double")
    found = backtest.long_short_backtest(table).orderBy("yearmon").collect()

    wealth = peak = 1.0
    held: dict[str, float] = {}
    nets, falls = [], []
    for month in sizes:
        order = sorted((f, s, r) for s, m, f, r in rows if m == month)
        if len(order) < 10:
            held = {}
            continue
        deciles = [10 * i // len(order) + 1 for i in range(len(order))]
        weights = {s: {10: 1, 1: -1}.get(d, 0) / deciles.count(d) for d, (_, s, _) in zip(deciles, order)}
        turnover = sum(abs(weights.get(s, 0) - held.get(s, 0)) for s in weights.keys() | held.keys())
        net = sum(weights[s] * r for _, s, r in order) - 0.001 * turnover
        held = {s: weights[s] * (1 + r) for _, s, r in order}
        wealth *= 1 + net
        peak = max(peak, wealth)
        nets.append(net)
        falls.append(1 - wealth / peak)
        row = found[len(nets) - 1]
        assert (row["yearmon"], row["n_stocks"]) == (month, len(order))
        assert [row[c] for c in ("turnover", "net_ret", "wealth", "drawdown")] == pytest.approx([turnover, net, wealth, falls[-1]])
    assert len(found) == len(nets) == 4
    total = backtest.backtest_summary(backtest.long_short_backtest(table)).first()
    assert (total["n_months"], total["sharpe"], total["max_drawdown"]) == (4, pytest.approx(np.mean(nets) / np.std(nets, ddof=1) * 12**0.5), pytest.approx(max(falls)))
    assert backtest.long_short_backtest(table.where("false")).isEmpty()
