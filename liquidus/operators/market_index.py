"""A market index of large, liquid stocks, chosen anew every half-year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index, yearmon_of

INDEX_SIZE = 300
BASE_LEVEL = 1000.0


def index_members(days: DataFrame, market_values: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """(stock, half): the members of each half-year, numbered by ``floor(month index / 6)``.

    They are chosen from the half-year before: of the stocks with a market value
    in its last month, the half that traded most money a day, and of those the
    ``size`` largest. Ties go to the smaller code.
    """
    month = month_index(F.col("yearmon"))
    traded = days.groupBy("stock", F.floor(month / 6).alias("half")).agg(F.avg("amount").alias("traded"))
    valued = market_values.where(month % 6 == 5).select("stock", F.floor(month / 6).alias("half"), "market_value")
    in_half = Window.partitionBy("half")
    stocks = valued.join(traded, ["stock", "half"])
    stocks = stocks.withColumn("place", F.row_number().over(in_half.orderBy(F.desc("traded"), "stock"))).withColumn("n", F.count("*").over(in_half))
    liquid = stocks.where(F.col("place") * 2 <= F.col("n") + 1)
    largest = F.row_number().over(in_half.orderBy(F.desc("market_value"), "stock"))
    return liquid.withColumn("place", largest).where(F.col("place") <= size).select("stock", (F.col("half") + 1).alias("half"))


def market_index(days: DataFrame, market_values: DataFrame, total_returns: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """(trade_date, n_members, index_ret, level) of each day on which a member has a return.

    Members weigh as much as their market value in the calendar month before.
    Choice, weights and returns use nothing later than the day itself.
    """
    month = month_index(F.col("yearmon")) + 1
    weights = market_values.select("stock", month.alias("month"), F.floor(month / 6).alias("half"), F.col("market_value").alias("weight"))
    # At most ``size`` rows a month.
    weights = F.broadcast(weights.join(index_members(days, market_values, size), ["stock", "half"]).drop("half"))
    held = total_returns.where("total_ret is not null").withColumn("month", month_index(yearmon_of(F.col("trade_date")))).join(weights, ["stock", "month"])
    daily = held.groupBy("trade_date").agg(
        F.count("*").alias("n_members"), (F.sum(F.col("weight") * F.col("total_ret")) / F.sum("weight")).alias("index_ret")
    )
    # One row a trading day, so a single task can run through them.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", F.product(1 + F.col("index_ret")).over(so_far) * BASE_LEVEL)
