"""Market days on which a stock should have a row but has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import yearmon_of


def market_calendar(stock_days: DataFrame) -> DataFrame:
    """(trade_date, day_no, yearmon, month_first, month_last): each day on which any stock has a row, numbered.

    ``month_first`` and ``month_last`` are the numbers of the month's first and
    last market day. The global window holds distinct days only, which the
    calendar bounds.
    """
    days = stock_days.select("trade_date").distinct()
    numbered = days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day_no"), yearmon_of(F.col("trade_date")).alias("yearmon"))
    month = Window.partitionBy("yearmon")
    return numbered.withColumns({"month_first": F.min("day_no").over(month), "month_last": F.max("day_no").over(month)})


def missing_trade_days(stock_days: DataFrame) -> DataFrame:
    """Stock-months with market days, between the stock's first and last row, on which it has no row.

    ``stock_days`` holds each (stock, trade_date) once and is read several times.
    Days are compared by number, so a stock without gaps costs one sorted pass;
    only the days inside gaps become rows.
    """
    market = F.broadcast(market_calendar(stock_days))
    numbered = stock_days.join(market.select("trade_date", "day_no"), "trade_date").select("stock", "day_no")
    order = Window.partitionBy("stock").orderBy("day_no")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = numbered.select(
        "stock", "day_no",
        F.lead("day_no").over(order).alias("next_no"),
        F.min("day_no").over(whole).alias("first_no"),
        F.max("day_no").over(whole).alias("last_no"),
    ).where(F.col("next_no") > F.col("day_no") + 1)
    inside = F.explode(F.sequence(F.col("day_no") + 1, F.col("next_no") - 1))
    missing = gaps.select("stock", "first_no", "last_no", inside.alias("day_no")).join(market, "day_no")
    expected = F.least("last_no", "month_last") - F.greatest("first_no", "month_first") + 1
    return missing.groupBy("stock", "yearmon", expected.cast("bigint").alias("n_expected")).agg(
        F.count(F.lit(1)).alias("n_missing"),
        F.min("trade_date").alias("first_missing"),
        F.max("trade_date").alias("last_missing"),
    )
