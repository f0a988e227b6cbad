"""How slowly prices take in market news, from three years of weekly returns.

A stock's weekly returns are fitted to the market's return of the same week, and
again with the four weeks before added. The more the older weeks explain, the
later the price follows. Both fits need nothing but sums of products, so weeks
are reduced to one row per stock and month, and 36 of those are added up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index, yearmon_from_index, yearmon_of
from liquidus.session import brought_together

# Send this module's functions to Python workers by value, so executors run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MONTHS = 36
MIN_WEEKS = 52
NEWS = ("m0", "m1", "m2", "m3", "m4")  # the market's return of the week and of the four before
RANK_TOLERANCE = 1e-10


def weekly_closes(days: DataFrame) -> DataFrame:
    """(stock, sunday, close): the last price above 0 of each week from Monday to Sunday."""
    sunday = F.date_add(F.trunc("trade_date", "week"), 6)
    return days.where(F.col("price") > 0).groupBy("stock", sunday.alias("sunday")).agg(F.max_by("price", "trade_date").alias("close"))


def _weekly_returns(closes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns of stocks (stock, week, sunday, ret), and ``NEWS`` of each week that has all five.

    Weeks without any price get no number, so the week before one is the last with prices.
    """
    in_order = Window.orderBy("sunday")  # one row a week
    weeks = closes.select("sunday").distinct().withColumn("week", F.row_number().over(in_order))
    of_stock = Window.partitionBy("stock").orderBy("week")
    rets = brought_together(closes.join(F.broadcast(weeks), "sunday"), "stock", n_rows=closes.count()).select(
        "stock", "week", "sunday",
        F.when(F.lag("week").over(of_stock) == F.col("week") - 1, F.col("close") / F.lag("close").over(of_stock) - 1).alias("ret"),
    ).where("ret is not null")
    market = weeks.join(rets.groupBy("week").agg(F.avg("ret").alias("m0")), "week", "left")
    news = market.select("week", "m0", *[F.lag("m0", k).over(in_order).alias(c) for k, c in enumerate(NEWS[1:], 1)])
    return rets, news.dropna()


def _delays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    width = len(NEWS) + 1
    for batch in batches:
        if batch.empty:
            continue
        n = batch["n_weeks"].to_numpy(float)[:, None, None]
        sums = np.stack(batch["sums"])
        products = np.stack(batch["products"]).reshape(-1, width, width)
        spread = products - sums[:, :, None] * sums[:, None, :] / n
        varies = (np.einsum("kii->ki", spread) > RANK_TOLERANCE * np.einsum("kii->ki", products))[:, :-1].all(1)
        batch, spread = batch[varies], spread[varies]
        scale = np.sqrt(np.einsum("kii->ki", spread))
        correlation = spread / (scale[:, :, None] * scale[:, None, :])
        spectrum = np.linalg.eigvalsh(correlation[:, :-1, :-1])
        full_rank = spectrum[:, 0] > RANK_TOLERANCE * spectrum[:, -1]
        among, with_stock = correlation[full_rank, :-1, :-1], correlation[full_rank, :-1, -1]
        all_weeks = (with_stock * np.linalg.solve(among, with_stock[:, :, None])[:, :, 0]).sum(1)
        found = batch.loc[full_rank, ["stock", "yearmon", "n_weeks"]]
        share = np.divide(with_stock[:, 0] ** 2, all_weeks, out=np.full(len(found), np.nan), where=all_weeks > 0)
        yield found.assign(delay=np.clip(1 - share, 0, 1))[["stock", "yearmon", "delay", "n_weeks"]]


def price_delay(closes: DataFrame) -> DataFrame:
    """(stock, yearmon, delay, n_weeks) of each month in which a stock has a weekly return.

    ``delay`` is 0 if older market returns explain nothing more, and near 1 if
    they explain nearly all; NULL if nothing is explained. Weeks belong to the
    month of their Sunday. Months with fewer than ``MIN_WEEKS`` usable weeks,
    equal returns only, or market returns that depend on each other, have no row.

    ``closes`` comes from :func:`weekly_closes` and is read several times, so
    give a written table.
    """
    rets, news = _weekly_returns(closes)
    rows = rets.join(F.broadcast(news), "week", "left")  # one row of news a week
    values = [F.col(c) for c in NEWS] + [F.when(F.col("m0").isNotNull(), F.col("ret"))]
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    sums = {f"s{i}": F.sum(v) for i, v in enumerate(values)} | {f"p{i}{j}": F.sum(values[i] * values[j]) for i, j in pairs}
    months = rows.groupBy("stock", month_index(yearmon_of(F.col("sunday"))).alias("month")).agg(
        F.count("m0").alias("n_weeks"), F.min(values[-1]).alias("low"), F.max(values[-1]).alias("high"), *[s.alias(c) for c, s in sums.items()]
    )
    so_far = Window.partitionBy("stock").orderBy("month").rangeBetween(1 - MONTHS, 0)
    rolled = months.select(
        "stock", yearmon_from_index(F.col("month")).alias("yearmon"),
        F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"),
        *[F.sum(c).over(so_far).alias(c) for c in ("n_weeks", *sums)],
    ).where((F.col("n_weeks") >= MIN_WEEKS) & (F.col("low") < F.col("high")))
    every = range(len(values))
    moments = rolled.select(
        "stock", "yearmon", "n_weeks", F.array(*[f"s{i}" for i in every]).alias("sums"),
        F.array(*[f"p{min(i, j)}{max(i, j)}" for i in every for j in every]).alias("products"),
    )
    return moments.mapInPandas(_delays, "stock string, yearmon int, delay double, n_weeks long")
