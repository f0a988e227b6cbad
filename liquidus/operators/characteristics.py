"""Eighteen characteristics per stock and month, from one row per stock and day.

Trade days are first reduced to one row of figures per stock and month. On the
dense spine every lag, three-year return and twelve-month regression is then a
frame of rows in one window by stock, so no characteristic needs a join of its
own and all of them share one sort.

Returns over several months come from closing prices: where each month of a
span has a return, the product of the returns is the last close over the close
before the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import ln_positive, ratio_or_null
from liquidus.operators import cross_section, factors, returns
from liquidus.session import brought_together

FURTHER_FACTORS = ("chmom", "mom36m", "chcsho", "indmom")
CHARACTERISTICS = (
    *factors.FACTORS, "size", "mom1m", "mom12m", "retvol", "maxret", "ill", "zerotrade", "beta", "idiovol", *FURTHER_FACTORS,
)
# Ranks of these are taken after rounding, as products and means carry noise that would break ties.
ROUNDED = ("mom12m", *FURTHER_FACTORS)

_SUMS = ("n", "sx", "sy", "sxx", "sxy", "syy")
_FIGURES = ("close", "retvol", "maxret", "ill", "n_days", "zero_days", "day_volume", *_SUMS, "xmin", "xmax")


def with_price_before(days: DataFrame) -> DataFrame:
    """Add ``before``, the stock's last price above 0 on an earlier day of the same month; NULL without one."""
    earlier = Window.partitionBy("stock", "yearmon").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("before", F.last(F.when(F.col("price") > 0, F.col("price")), ignorenulls=True).over(earlier))


def _first_returns(days: DataFrame) -> DataFrame:
    """(stock, yearmon, trade_date, ret, amount) of each month's first day with a price, from the last price before the month."""
    months = days.where(F.col("price") > 0).groupBy("stock", "yearmon").agg(
        F.min("trade_date").alias("trade_date"), F.min_by("price", "trade_date").alias("price"),
        F.min_by("amount", "trade_date").alias("amount"), F.max_by("price", "trade_date").alias("close"),
    )
    before = F.lag("close").over(Window.partitionBy("stock").orderBy("yearmon"))
    return months.select("stock", "yearmon", "trade_date", (F.col("price") / before - 1).alias("ret"), "amount").where("ret is not null")


def month_figures(days: DataFrame) -> DataFrame:
    """Per stock and month: last close, return statistics, day counts and the sums of a market regression.

    ``days`` is read several times, so give a written table, best one of
    :func:`with_price_before`. Its rows then stay where they are: only the first
    return of a month reaches into another month, and it is found from one row a
    month and added as a row of its own, which no day count sees.
    """
    if "before" not in days.columns:
        days = with_price_before(days)
    within = F.when(F.col("price") > 0, F.col("price") / F.col("before") - 1)
    rows = days.select("stock", "yearmon", "trade_date", "price", "volume", "amount", within.alias("ret"), F.lit(1).alias("day"))
    rows = rows.unionByName(_first_returns(days), allowMissingColumns=True)
    market = returns.market_daily_return(rows).select("trade_date", "mkt_ret")
    x, y = F.when(F.col("ret").isNotNull(), F.col("mkt_ret")), F.col("ret")
    return rows.join(F.broadcast(market), "trade_date", "left").groupBy("stock", "yearmon").agg(
        F.max_by("price", F.when(F.col("price") > 0, F.col("trade_date"))).alias("close"),
        F.stddev_samp(y).alias("retvol"),
        F.max(y).alias("maxret"),
        F.avg(F.when(F.col("amount") > 0, F.abs(y) / F.col("amount"))).alias("ill"),
        F.count("day").alias("n_days"),
        F.count_if(F.col("volume") == 0).alias("zero_days"),
        F.sum("volume").alias("day_volume"),
        F.count(y).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"),
        F.min(x).alias("xmin"), F.max(x).alias("xmax"),
    )


def _growth(first: int, last: int) -> Column:
    """Return over months t-first to t-last; NULL unless each has a return."""
    w = Window.partitionBy("stock").orderBy("month_id")
    complete = F.count("ret").over(w.rowsBetween(-first, -last)) == first - last + 1
    return F.when(complete, F.lag("close", last).over(w) / F.lag("prev_close", first).over(w) - 1)


def raw_characteristics(spine: DataFrame, monthly: DataFrame, days: DataFrame, changes: DataFrame) -> DataFrame:
    """Every factor panel row with its characteristics but ``indmom``, and ``next_ret``, the return of month t+1."""
    figures = monthly.join(month_figures(days), ["stock", "yearmon"])
    cells = factors.factor_cells(spine, figures, changes, keep=_FIGURES)
    w = Window.partitionBy("stock").orderBy("month_id")
    year = w.rowsBetween(1 - returns.BETA_MONTHS, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("prev_close", F.last("close", ignorenulls=True).over(before))
    cells = cells.withColumn("ret", F.col("close") / F.col("prev_close") - 1)
    cells = cells.withColumns(
        {
            "mom1m": F.lag("ret").over(w),
            "mom12m": _growth(11, 1),
            "chmom": _growth(6, 1) - _growth(12, 7),
            "mom36m": _growth(36, 13),
            "chcsho": F.when(F.col("shares") != 0, ratio_or_null(F.col("shares"), F.lag("shares", 12).over(w)) - 1),
            "next_ret": F.lead("ret").over(w),
            **{c: F.sum(c).over(year) for c in _SUMS},
            "xmin": F.min("xmin").over(year),
            "xmax": F.max("xmax").over(year),
        }
    )
    turnover = ratio_or_null(F.col("day_volume"), F.col("shares"))
    beta, idiovol = returns.market_fit()
    return cells.where(factors.informative(*factors.FACTORS)).select(
        "stock", "yearmon", *factors.FACTORS,
        F.when(F.col("shares") > 0, ln_positive(F.col("close") * F.col("shares"))).alias("size"),
        "mom1m", "mom12m", "retvol", "maxret", "ill",
        F.when(turnover > 0, returns.zero_trading_days(F.col("zero_days"), F.col("n_days"), turnover)).alias("zerotrade"),
        beta.alias("beta"), idiovol.alias("idiovol"),
        "chmom", "mom36m", "chcsho", "next_ret",
    )


def with_industry_momentum(panel: DataFrame) -> DataFrame:
    """Add ``indmom``, the mean ``mom12m`` of the month's stocks in the same industry class; drops ``indcd``.

    The rows of a month end up in one place, where they can be ranked without being moved again.
    """
    peers = Window.partitionBy("yearmon", "indcd")
    means = F.when(F.col("indcd").isNotNull(), F.avg("mom12m").over(peers))
    return brought_together(panel, "yearmon").withColumn("indmom", means).drop("indcd")


def scaled_characteristics(panel: DataFrame) -> DataFrame:
    """The characteristics scaled to [-1, 1] by rank within the month, 0 where missing, with ``section`` and ``next_ret``."""
    rounded = panel.withColumns({c: F.round(c, 10) for c in ROUNDED})
    scaled = cross_section.scaled_by_rank(rounded, CHARACTERISTICS, ("stock", "yearmon", "section", "next_ret"))
    return scaled.select("stock", "yearmon", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in CHARACTERISTICS], "section", "next_ret")
