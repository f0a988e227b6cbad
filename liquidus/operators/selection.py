"""Backward selection of characteristics that tell something about next month's return.

Every month's rows are reduced to one matrix of sums of products. Each round of the
selection solves small systems from these matrices, one a month, and never reads
the rows again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquidus.operators.regression import fama_macbeth, solve_normal_equations

# Send this module's functions to Python workers by value, so executors run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_T = 3.0
SPARE_ROWS = 10


def monthly_products(panel: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """(yearmon, varies, products): which features differ within the month, and the sums of products of
    intercept, features and return. Rows without ``next_ret`` are left out. ``panel`` is read twice.
    """
    width = len(features) + 2

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for month, rows in batch.groupby("yearmon"):
                x = np.column_stack([np.ones(len(rows)), rows[[*features, "next_ret"]]])
                sums[month] = sums.get(month, 0) + x.T @ x
        for month, total in sums.items():
            yield pd.DataFrame({"yearmon": month, "position": np.arange(width * width), "value": total.ravel()})

    known = panel.where("next_ret is not null").select("yearmon", *features, "next_ret")
    parts = known.mapInPandas(add, "yearmon int, position int, value double")
    cells = parts.groupBy("yearmon", "position").agg(F.sum("value").alias("value"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda p: p["value"])
    varies = known.groupBy("yearmon").agg(F.array(*[F.min(c) < F.max(c) for c in features]).alias("varies"))
    return varies.join(cells.groupBy("yearmon").agg(in_order.alias("products")), "yearmon")


def monthly_fits(months: DataFrame, features: tuple[str, ...], remaining: list[str]) -> DataFrame:
    """(yearmon, term, coef): each month's least-squares fit of the return to the ``remaining`` features that vary.

    Months with fewer than ``SPARE_ROWS`` rows more than coefficients, or
    with features that depend on each other, are left out.
    """
    places = [i for i, c in enumerate(features) if c in remaining]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for month, varies, flat in zip(batch["yearmon"], batch["varies"], batch["products"]):
                used = [i for i in places if varies[i]]
                total = np.asarray(flat, float).reshape(len(features) + 2, -1)
                terms = [0, *(i + 1 for i in used)]
                if total[0, 0] >= len(terms) + SPARE_ROWS:
                    fitted = solve_normal_equations(total[np.ix_(terms, terms)], total[terms, -1])
                    if fitted is not None:
                        found += [(month, features[i], c) for i, c in zip(used, fitted[1:])]
            yield pd.DataFrame(found, columns=["yearmon", "term", "coef"])

    return months.mapInPandas(fit, "yearmon int, term string, coef double")


def select_characteristics(months: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row per feature: whether it is kept, the round it was removed in, and its statistics then or at the end.

    Each round removes the feature whose mean coefficient has the smallest
    t-statistic, if that is below ``LEAST_T``. An undefined one counts as 0, and
    of equal ones the first by name goes. ``months`` comes from
    :func:`monthly_products` and is read once a round, so give a written table.
    """
    remaining, rows = sorted(features), []
    for number in range(1, len(features) + 1):
        # One row a feature reaches the driver.
        stats = {r["term"]: r for r in fama_macbeth(monthly_fits(months, features, remaining)).collect()}
        figures = {c: (stats[c]["n_months"], stats[c]["mean_coef"], stats[c]["t_stat"]) if c in stats else (0, None, None) for c in remaining}
        weakest = min(remaining, key=lambda c: abs(figures[c][2] or 0.0))
        if abs(figures[weakest][2] or 0.0) >= LEAST_T:
            rows += [(c, True, None, *figures[c]) for c in remaining]
            break
        rows.append((weakest, False, number, *figures[weakest]))
        remaining.remove(weakest)
    schema = "characteristic string, kept boolean, removed_in int, n_months long, mean_coef double, t_stat double"
    return months.sparkSession.createDataFrame(rows, schema)
