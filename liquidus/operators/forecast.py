"""Next-month return forecasts from models that know earlier years only.

A ridge regression needs nothing of its training rows but sums of products. So
each year's rows are reduced to one matrix of such sums, the matrices of all
earlier years are added up, and one small system is solved for each year. The
number of matrices grows with the years, not with the rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index

# Send this module's functions to Python workers by value, so executors run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY = 1.0


def yearly_products(panel: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """(year, position, value): sums of products of intercept, features and return, by the year the return falls in.

    Every year with a panel row is there; one without returns holds zeros.
    """
    width = len(features) + 2

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for year in batch["year"].unique():
                sums.setdefault(int(year), np.zeros((width, width)))
            known = batch[batch["next_ret"].notna()]
            for year, rows in known.groupby("next_year"):
                x = np.column_stack([np.ones(len(rows)), rows[list(features)], rows["next_ret"]])
                sums[int(year)] = sums.get(int(year), 0) + x.T @ x
        for year, total in sums.items():
            yield pd.DataFrame({"year": year, "position": np.arange(width * width), "value": total.ravel()})

    rows = panel.select(*features, "next_ret", _year("yearmon").alias("year"), _year("yearmon", 1).alias("next_year"))
    parts = rows.mapInPandas(add, "year int, position int, value double")
    return parts.groupBy("year", "position").agg(F.sum("value").alias("value"))


def _year(yearmon: str, months_later: int = 0):
    return F.floor((month_index(F.col(yearmon)) + months_later) / 12).cast("int")


def walk_forward_models(panel: DataFrame, features: tuple[str, ...], penalty: float = PENALTY) -> DataFrame:
    """(year, n_train, coefficients): for each year with earlier returns, the ridge fit to all of them.

    The intercept comes first and is not penalised.
    """
    width = len(features) + 2
    earlier = Window.partitionBy("position").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sums = yearly_products(panel, features).select("year", "position", F.sum("value").over(earlier).alias("value"))
    products = F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda p: p["value"])
    years = sums.where(F.col("value").isNotNull()).groupBy("year").agg(products.alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for year, flat in zip(batch["year"], batch["products"]):
                total = np.asarray(flat, float).reshape(width, width)
                if total[0, 0] > 0:
                    weight = np.diag([0.0] + [penalty] * len(features))
                    rows.append((year, int(total[0, 0]), np.linalg.solve(total[:-1, :-1] + weight, total[:-1, -1])))
            yield pd.DataFrame(rows, columns=["year", "n_train", "coefficients"])

    return years.mapInPandas(solve, "year int, n_train long, coefficients array<double>")


def walk_forward_forecasts(panel: DataFrame, features: tuple[str, ...], penalty: float = PENALTY) -> DataFrame:
    """(stock, yearmon, forecast, next_ret, n_train) for each row of a year with a model.

    ``panel`` holds the features without NULLs, and ``next_ret``, the return of
    the month after ``yearmon``, where known. It is read twice.
    """
    models = F.broadcast(walk_forward_models(panel, features, penalty))
    forecast = F.col("coefficients")[0]
    for i, feature in enumerate(features, 1):
        forecast = forecast + F.col("coefficients")[i] * F.col(feature)
    rows = panel.withColumn("year", _year("yearmon")).join(models, "year")
    return rows.select("stock", "yearmon", forecast.alias("forecast"), "next_ret", "n_train")


def out_of_sample_accuracy(forecasts: DataFrame) -> DataFrame:
    """(year, n, r2): the share of squared returns that the year's forecasts explain, against forecasts of 0.

    Rows without a known return don't count; r2 is NULL where all returns are 0.
    """
    actual, error = F.col("next_ret"), F.col("next_ret") - F.col("forecast")
    years = forecasts.where(actual.isNotNull()).groupBy(F.floor(F.col("yearmon") / 100).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("left"), F.sum(actual * actual).alias("all")
    )
    return years.select("year", "n", F.when(F.col("all") > 0, 1 - F.col("left") / F.col("all")).alias("r2"))
