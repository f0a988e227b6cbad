"""Half-year momentum, size within the industry, and dividend factors of panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index, yearmon_of
from liquidus.operators.distributions import valid_notices
from liquidus.operators.industry import industry_as_of


def size_within_industry(panel: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame:
    """(stock, yearmon, mve_ia): ``size`` less its mean over the month's rows of the same industry class.

    NULL without a size or a class. ``panel`` is read twice.
    """
    peers = Window.partitionBy("yearmon", "indcd")
    apart = F.when(F.col("indcd").isNotNull(), F.col("size") - F.avg("size").over(peers))
    return panel.join(industry_as_of(panel, links, classes), ["stock", "yearmon"]).select("stock", "yearmon", apart.alias("mve_ia"))


def extended_factors(sizes: DataFrame, prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Each row of ``sizes`` (stock, yearmon, mve_ia) with ``mom6m``, ``dy``, ``divi`` and ``divo``.

    ``mom6m`` is the return from the end of month t-6 to that of t-1 with
    distributions counted. ``dy`` is the cash paid per share in the twelve months
    up to t over the month's last price: 0 without dividends, NULL without a
    price. ``divi`` marks stocks that paid in these months but not in the twelve
    before, ``divo`` the reverse.

    Rows, prices and dividends are laid out together by stock and month, so
    one window by stock reaches all of them. ``prices`` are adjusted prices.
    """
    paid = valid_notices(notices).where((F.col("cash") > 0) & (F.col("cash") < float("inf")))
    parts = (
        sizes.withColumn("month", month_index(F.col("yearmon"))),
        prices.select("stock", "trade_date", "price", "adj_price", month_index(yearmon_of(F.col("trade_date"))).alias("month")),
        paid.select("stock", month_index(yearmon_of(F.col("exdt"))).alias("month"), "cash"),
    )
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    months = rows.groupBy("stock", "month").agg(
        F.max("yearmon").alias("yearmon"), F.max("mve_ia").alias("mve_ia"),
        F.max_by("price", "trade_date").alias("price"), F.max_by("adj_price", "trade_date").alias("adj_price"),
        F.sum("cash").alias("cash"),
    )
    of_stock = Window.partitionBy("stock").orderBy("month")
    year, year_before = of_stock.rangeBetween(-11, 0), of_stock.rangeBetween(-23, -12)
    start, end = (F.max("adj_price").over(of_stock.rangeBetween(-k, -k)) for k in (6, 1))
    pays, paid_before = (F.count("cash").over(w) > 0 for w in (year, year_before))
    return months.select(
        "stock", "yearmon", (end / start - 1).alias("mom6m"), "mve_ia",
        F.when(F.col("price").isNotNull(), F.coalesce(F.sum("cash").over(year), F.lit(0.0)) / F.col("price")).alias("dy"),
        (pays & ~paid_before).cast("int").alias("divi"), (paid_before & ~pays).cast("int").alias("divo"),
    ).where("yearmon is not null")
