"""What trading on return forecasts would have earned, after costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index, yearmon_from_index

COST = 0.001
MIN_STOCKS = 10


def decile_positions(forecasts: DataFrame) -> DataFrame:
    """(stock, month, next_ret, decile, n) of rows with a known return, deciles by forecast within the month.

    Forecasts are rounded, so that the order doesn't hang on the last bits of a
    sum; ties go by code. Months with fewer than ten stocks are left out.
    """
    month = Window.partitionBy("month")
    rows = forecasts.where("next_ret is not null").select("stock", month_index(F.col("yearmon")).alias("month"), "next_ret", F.round("forecast", 10).alias("forecast"))
    rows = rows.withColumn("place", F.row_number().over(month.orderBy("forecast", "stock"))).withColumn("n", F.count("*").over(month))
    decile = F.floor((F.col("place") - 1) * 10 / F.col("n")) + 1
    return rows.where(F.col("n") >= MIN_STOCKS).select("stock", "month", "next_ret", decile.alias("decile"), "n")


def long_short_backtest(forecasts: DataFrame, cost: float = COST) -> DataFrame:
    """One row a month of a portfolio long in the highest and short in the lowest tenth of forecasts.

    (yearmon, n_stocks, long_ret, short_ret, turnover, net_ret, wealth,
    drawdown). Turnover is what must be traded to get from last month's
    holdings, grown or shrunk by their returns, to this month's weights; each
    unit of it costs ``cost``. After a month without a portfolio all is bought
    anew. ``forecasts`` is read twice.
    """
    ranked = decile_positions(forecasts)
    long, short = F.col("decile") == 10, F.col("decile") == 1
    months = ranked.groupBy("month").agg(
        F.first("n").alias("n_stocks"),
        F.avg(F.when(long, F.col("next_ret"))).alias("long_ret"),
        F.avg(F.when(short, F.col("next_ret"))).alias("short_ret"),
    )
    side = F.count("*").over(Window.partitionBy("month", "decile"))
    held = ranked.where(long | short).withColumn("weight", F.when(long, 1 / side).otherwise(-1 / side))
    # Each holding is bought in its own month and, as grown by then, given up in the next.
    trades = F.explode(
        F.array(
            F.struct("month", F.col("weight").alias("change")),
            F.struct((F.col("month") + 1).alias("month"), (-F.col("weight") * (1 + F.col("next_ret"))).alias("change")),
        )
    )
    traded = held.select("stock", trades.alias("t")).groupBy("stock", F.col("t.month").alias("month")).agg(F.sum("t.change").alias("change"))
    months = months.join(traded.groupBy("month").agg(F.sum(F.abs("change")).alias("turnover")), "month")
    months = months.withColumn("net_ret", F.col("long_ret") - F.col("short_ret") - cost * F.col("turnover"))
    # One row a month, so a single task can run through them.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("wealth", F.product(1 + F.col("net_ret")).over(so_far))
    drawdown = 1 - F.col("wealth") / F.greatest(F.max("wealth").over(so_far), F.lit(1.0))
    return months.select(
        yearmon_from_index(F.col("month")).alias("yearmon"), "n_stocks", "long_ret", "short_ret", "turnover", "net_ret", "wealth", drawdown.alias("drawdown")
    )


def backtest_summary(months: DataFrame) -> DataFrame:
    """One row: n_months, the annualised Sharpe ratio of the net returns and the largest drawdown.

    The ratio is NULL below two months or where all returns are equal.
    """
    totals = months.agg(F.count("*").alias("n_months"), F.avg("net_ret").alias("mean"), F.stddev_samp("net_ret").alias("sd"), F.max("drawdown").alias("max_drawdown"))
    return totals.select("n_months", F.when(F.col("sd") > 0, F.col("mean") / F.col("sd") * 12**0.5).alias("sharpe"), "max_drawdown")
