"""Results worked out by hand on a few made-up rows."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from liquidus.operators import cross_section, returns
from liquidus.plans import ingest
from liquidus.plans.inputs import Inputs
from liquidus.sources.sinks import read_rejected_rows, read_trade_snapshot


def test_every_month_has_ten_correlations(spark):
    rows = [("a", 202001, 1.0, None, 1, 2.0, 1.0), ("b", 202001, 2.0, None, 2, 2.0, 3.0), ("c", 202001, 3.0, None, 3, 2.0, 2.0)]
    panel = spark.createDataFrame(rows, "stock string, yearmon int, dolvol double, turn double, zero bigint, std_dolvol double, std_turn double")
    found = {(r["factor_a"], r["factor_b"]): (r["n"], r["corr"]) for r in cross_section.pairwise_correlations(panel).collect()}
    assert len(found) == 10
    assert found["dolvol", "turn"] == (0, None)
    assert found["dolvol", "std_dolvol"] == (3, None)
    assert found["dolvol", "zero"] == (3, pytest.approx(1.0))
    assert found["dolvol", "std_turn"] == (3, pytest.approx(0.5))


def test_beta_of_a_suspended_stock_lasts_while_its_year_has_days(spark):
    days = [date(2020, 1, 1) + timedelta(k) for k in range(150)]
    market = [0.01 * (k % 7 - 3) for k in range(150)]
    own = [2 * m + (0.001 if k % 2 else -0.001) for k, m in enumerate(market)]
    rows = [("a", d, d.year * 100 + d.month, y) for d, y in zip(days, own)]
    daily = spark.createDataFrame(rows, "stock string, trade_date date, yearmon int, ret double")
    found = {r["yearmon"]: r for r in returns.beta_idiovol(daily, spark.createDataFrame(list(zip(days, market)), "trade_date date, mkt_ret double")).collect()}
    # January to April have 121 days; trading ends in May and January leaves the window after December.
    assert sorted(found) == [*range(202004, 202013)]
    slope, start = np.polyfit(market, own, 1)
    spread = np.sqrt(((np.array(own) - slope * np.array(market) - start) ** 2).sum() / 148)
    assert found[202009]["n_days"] == 150
    assert found[202009]["beta"] == pytest.approx(slope)
    assert found[202009]["idiovol"] == pytest.approx(spread)


def test_snapshot_and_quarantine_hold_every_row_but_labels(spark, odd_dir, tmp_path):
    target = str(tmp_path / "snapshot")
    ingest.ingest_trade_workbooks(spark, odd_dir, target)
    kept = read_trade_snapshot(spark, target).count()
    bad = read_rejected_rows(spark, target)
    assert bad.where("reason is null").isEmpty()
    assert kept + bad.count() == Inputs(spark, odd_dir).classified.where(~F.col("is_label")).count()
