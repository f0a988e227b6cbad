"""Prices adjusted for what holders received: cash dividends and bonus shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.session import brought_together


def valid_notices(notices: DataFrame) -> DataFrame:
    """(stock, exdt, cash, bonus): the last notice of each stock and ex-date, per share held.

    A later notice corrects an earlier one, so notices sent twice count once.
    Notices without a code or an ex-date are left out; a missing amount is 0.
    """
    last = F.max_by(F.struct("cash", "bonus"), F.struct("announced", "notice_id"))
    dated = notices.where("stkcd is not null and exdt is not null")
    kept = dated.groupBy(F.col("stkcd").alias("stock"), "exdt").agg(last.alias("amounts"))
    return kept.select("stock", "exdt", *[(F.coalesce(f"amounts.{c}", F.lit(0.0)) / 10).alias(c) for c in ("cash", "bonus")])


def _price_step(before: Column, cash: Column, bonus: Column) -> Column:
    """The share of the price before that is left when a distribution takes effect; 1 for impossible amounts."""
    possible = (cash >= 0) & (bonus >= 0) & (cash < before) & (bonus < float("inf"))
    return F.when(possible, (before - cash) / (before * (1 + bonus))).otherwise(1.0)


def adjusted_prices(days: DataFrame, notices: DataFrame, n_rows: int = 0) -> DataFrame:
    """(stock, trade_date, price, factor, adj_price, total_ret) of every day with a price above 0.

    A distribution takes effect on the stock's first such day on or after its
    ex-date. ``factor`` carries a price to the level of the stock's last day;
    ``total_ret`` is the return since the day before with distributions counted.

    Days and notices are laid out together by stock, latest first, so that each
    notice finds its day without a range join. All later steps keep that
    partitioning. ``days`` has one row per stock and day, ``n_rows`` in all or about so many.
    """
    priced = days.where(F.col("price") > 0).select("stock", F.col("trade_date").alias("day"), "price", F.lit(0.0).alias("cash"), F.lit(0.0).alias("bonus"))
    due = valid_notices(notices).select("stock", F.col("exdt").cast("date").alias("day"), F.lit(None).cast("double").alias("price"), "cash", "bonus")
    latest_first = Window.partitionBy("stock").orderBy(F.desc("day"), F.desc_nulls_last("price"))
    effective = F.min(F.when(F.col("price").isNotNull(), F.col("day"))).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    rows = brought_together(priced.unionByName(due), "stock", n_rows=n_rows).withColumn("trade_date", effective).where("trade_date is not null")
    rows = rows.groupBy("stock", "trade_date").agg(F.max("price").alias("price"), F.sum("cash").alias("cash"), F.sum("bonus").alias("bonus"))

    backwards = Window.partitionBy("stock").orderBy(F.desc("trade_date"))
    rows = rows.withColumn("before", F.lead("price").over(backwards))
    rows = rows.withColumn("step", _price_step(F.col("before"), F.col("cash"), F.col("bonus")))
    later = F.product("step").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("factor", F.coalesce(later, F.lit(1.0)))
    total = F.col("price") / (F.col("before") * F.col("step")) - 1
    return rows.select("stock", "trade_date", "price", "factor", (F.col("price") * F.col("factor")).alias("adj_price"), total.alias("total_ret"))
