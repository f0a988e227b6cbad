"""Monthly cross-sectional regressions (Fama-MacBeth) of next-month returns on the factors.

Spark reduces each month's cross-section to the moments of a least-squares
fit: the count, X'X and X'y, with X the intercept and the five factors.
These are sums, combined map-side, so the shuffle carries one small row per
month and task. Only the 6 x 6 systems are solved in Python, one short row
per month, with the columns scaled to unit diagonal first so that factors
of very different magnitude do not ruin the conditioning.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Send this module's functions to Python workers by value, so executors run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTORS = ("dolvol", "turn", "zero", "std_dolvol", "std_turn")
TERMS = ("intercept",) + FACTORS
MIN_STOCKS = 10
RANK_TOLERANCE = 1e-10


def monthly_moments(panel_next: DataFrame) -> DataFrame:
    """Per yearmon: n, the flattened X'X (row-major, 6 x 6) and X'y over complete rows."""
    complete = panel_next
    for c in (*FACTORS, "next_ret"):
        complete = complete.where(F.col(c).isNotNull())
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in FACTORS]
    y = F.col("next_ret")
    k = len(xs)
    sums = []
    for i in range(k):
        for j in range(k):
            sums.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
    sums += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(k)]
    g = complete.groupBy("yearmon").agg(F.count(F.lit(1)).alias("n"), *sums)
    return g.select(
        "yearmon", "n",
        F.array(*[F.col(f"xx_{i}_{j}") for i in range(k) for j in range(k)]).alias("xtx"),
        F.array(*[F.col(f"xy_{i}") for i in range(k)]).alias("xty"),
    )


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray | None:
    """Least-squares coefficients from X'X and X'y, or None when X lacks full column rank."""
    d = np.diag(xtx).astype(float)
    if np.any(d <= 0):
        return None
    s = 1.0 / np.sqrt(d)
    scaled = xtx * s[:, None] * s[None, :]
    eig = np.linalg.eigvalsh(scaled)
    if eig.min() <= RANK_TOLERANCE * eig.max():
        return None
    z = np.linalg.solve(scaled, xty * s)
    return z * s


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    k = len(TERMS)
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.n < MIN_STOCKS:
                continue
            coef = solve_normal_equations(np.asarray(row.xtx, float).reshape(k, k), np.asarray(row.xty, float))
            if coef is None:
                continue
            out.extend((row.yearmon, term, float(c)) for term, c in zip(TERMS, coef))
        yield pd.DataFrame(out, columns=["yearmon", "term", "coef"])


def monthly_coefficients(moments: DataFrame) -> DataFrame:
    """(yearmon, term, coef) for every month with enough stocks and a full-rank design."""
    return moments.mapInPandas(_solve_batches, "yearmon int, term string, coef double")


def fama_macbeth(coefficients: DataFrame) -> DataFrame:
    """Per term: months fitted, mean coefficient and its t-statistic across months."""
    g = coefficients.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg("coef").alias("mean_coef"),
        F.stddev_samp("coef").alias("sd"),
    )
    t = F.when((F.col("n_months") >= 2) & (F.col("sd") != 0),
               F.col("mean_coef") / (F.col("sd") / F.sqrt(F.col("n_months"))))
    return g.select("term", "n_months", "mean_coef", t.alias("t_stat"))
