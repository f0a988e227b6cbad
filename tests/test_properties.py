"""Properties of the corrected panel: clean keys and values, partition independence, causality."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from liquidus.operators import calendar, factors
from liquidus.plans.inputs import Inputs


def _panel(spark, trades, changes):
    monthly = factors.monthly_activity(trades)
    axis = calendar.calendar_axis(spark, monthly, changes)
    spine = calendar.panel_spine(calendar.panel_stocks(changes), axis)
    return factors.factor_panel(factors.factor_cells(spine, monthly, changes))


def _as_dict(df):
    return {(r["stock"], r["yearmon"]): tuple(r[f] for f in factors.FACTORS) for r in df.collect()}


def _same(a, b):
    return all(
        (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12))
        for x, y in zip(a, b)
    )


def test_keys_unique_and_values_finite(spark, odd_dir):
    panel = Inputs(spark, odd_dir).factor_panel
    assert panel.groupBy("stock", "yearmon").count().where("count > 1").count() == 0
    bad = F.lit(False)
    for f in factors.FACTORS:
        c = F.col(f).cast("double")
        bad = bad | F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(False))
    assert panel.where(bad).count() == 0


def test_repartitioning_changes_nothing(spark, sf0001):
    inp = Inputs(spark, sf0001)
    a = _as_dict(_panel(spark, inp.trades, inp.changes))
    b = _as_dict(_panel(spark, inp.trades.repartition(7, "path"), inp.changes.repartition(3)))
    assert a.keys() == b.keys()
    assert all(_same(a[k], b[k]) for k in a)


def test_later_months_never_change_earlier_cells(spark, sf0001):
    inp = Inputs(spark, sf0001)
    months = sorted(r["yearmon"] for r in inp.trades.select("yearmon").distinct().collect())
    cut = months[len(months) // 2]
    full = _as_dict(_panel(spark, inp.trades, inp.changes))
    early = _as_dict(_panel(spark, inp.trades.where(F.col("yearmon") < cut), inp.changes))
    before_full = {k: v for k, v in full.items() if k[1] < cut}
    before_early = {k: v for k, v in early.items() if k[1] < cut}
    assert before_full.keys() == before_early.keys()
    assert all(_same(before_full[k], before_early[k]) for k in before_full)
