"""Queries without a SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from liquidus.operators import regression
from liquidus.plans import cross_section, panel
from liquidus.plans.inputs import Inputs


def test_fama_macbeth_matches_numpy_least_squares(spark, sf0001):
    panel_next = Inputs(spark, sf0001).panel_next
    cols = ["yearmon", *regression.FACTORS, "next_ret"]
    rows = [r for r in panel_next.select(*cols).collect() if all(r[c] is not None for c in cols)]
    by_month: dict[int, list] = {}
    for r in rows:
        by_month.setdefault(r["yearmon"], []).append(r)
    expected: dict[str, list[float]] = {t: [] for t in regression.TERMS}
    for month_rows in by_month.values():
        if len(month_rows) < regression.MIN_STOCKS:
            continue
        x = np.array([[1.0] + [float(r[f]) for f in regression.FACTORS] for r in month_rows])
        y = np.array([r["next_ret"] for r in month_rows])
        xs = x / np.abs(x).max(axis=0)
        if np.linalg.matrix_rank(xs) < x.shape[1]:
            continue
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        for t, c in zip(regression.TERMS, coef):
            expected[t].append(c)
    got = {r["term"]: r for r in cross_section.fama_macbeth_liquidity(spark, sf0001).collect()}
    for term, coefs in expected.items():
        if not coefs:
            assert term not in got
            continue
        assert got[term]["n_months"] == len(coefs)
        assert math.isclose(got[term]["mean_coef"], float(np.mean(coefs)), rel_tol=1e-6, abs_tol=1e-12)


def test_rank_deficient_design_is_skipped():
    xtx = np.array([[4.0, 2.0], [2.0, 1.0]])
    assert regression.solve_normal_equations(xtx, np.array([1.0, 0.5])) is None


def test_approx_quantiles_within_rank_tolerance(spark, sf0001):
    fp = panel.factor_panel_frame(spark, sf0001)
    exact: dict[tuple, list[float]] = {}
    for r in cross_section.long_factors_frame(fp).collect():
        exact.setdefault((r["yearmon"], r["factor"]), []).append(r["value"])
    for r in cross_section.factor_quantiles_approx(spark, sf0001).collect():
        values = sorted(exact[(r["yearmon"], r["factor"])])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "value must occur in the data"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_stocks_within_five_percent(spark, sf0001):
    trades = Inputs(spark, sf0001).trades
    exact = {r["yearmon"]: r["n"]
             for r in trades.groupBy("yearmon").agg(F.count_distinct("stock").alias("n")).collect()}
    approx = {r["yearmon"]: r["n_stocks_approx"] for r in cross_section.distinct_stocks_approx(spark, sf0001).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for m in exact if abs(approx[m] - exact[m]) <= 0.05 * exact[m])
    assert close >= 0.99 * len(exact)
