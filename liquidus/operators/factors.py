"""The five monthly liquidity factors on the calendar panel.

All factors come from one stock-month aggregate of the daily trade rows,
joined to the dense spine, and one window partitioned by stock and ordered by month:

============  ================================================================
dolvol        ln of the money traded in month t-2; NULL without rows or when
              the sum is not positive
turn          volume of months t-3..t-1 over the shares in effect at t; NULL
              when shares are missing or 0, or none of those months traded
zero          zero-volume trade rows of month t-1; NULL when t-1 has no row
std_dolvol    sample deviation of daily money traded in month t
std_turn      sample deviation of daily volume in month t over shares at t
============  ================================================================

Undefined values stay NULL. Lags use row positions on the dense spine, which
equal calendar months because the spine has every month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import ln_positive, ratio_or_null
from liquidus.operators.shares import carry_shares_forward, monthly_known_shares

FACTORS = ("dolvol", "turn", "zero", "std_dolvol", "std_turn")


def monthly_activity(trades: DataFrame) -> DataFrame:
    """Per (stock, yearmon): row count, sums, zero-volume rows and deviations.

    Repeated rows are all counted. The aggregate is algebraic, so each map
    task combines its rows before the shuffle and a hot stock costs no more
    than any other.
    """
    return trades.groupBy("stock", "yearmon").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("volume") == 0).alias("zero_rows"),
        F.stddev_samp("amount").alias("sd_amount"),
        F.stddev_samp("volume").alias("sd_volume"),
    )


def mergeable_sums() -> list[Column]:
    """Aggregates of trade rows that :func:`merge_sums` can add up later."""
    n = F.count(F.lit(1))
    return [
        n.alias("n_rows"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("volume") == 0).alias("zero_rows"),
        F.avg("amount").alias("mean_amount"),
        (F.var_pop("amount") * n).alias("m2_amount"),
        F.avg("volume").alias("mean_volume"),
        (F.var_pop("volume") * n).alias("m2_volume"),
    ]


def merge_sums(partials: DataFrame) -> DataFrame:
    """One row of :func:`mergeable_sums` per (stock, yearmon) from several."""
    return _with_month_means(partials).groupBy("stock", "yearmon").agg(*[c.alias(name) for name, c in _merged_sums().items()])


def with_month_sums(days: DataFrame) -> DataFrame:
    """Add ``month``: on a stock's last day of each month what :func:`merge_sums` gives for it, NULL on other days.

    ``days`` has one row of :func:`mergeable_sums` per stock and day.
    """
    month = Window.partitionBy("stock", "yearmon")
    last = F.max("trade_date").over(month) == F.col("trade_date")
    sums = F.struct(*[c.over(month).alias(name) for name, c in _merged_sums().items()])
    return _with_month_means(days).withColumn("month", F.when(last, sums)).drop("mu_v", "mu_a")


def _with_month_means(partials: DataFrame) -> DataFrame:
    month = Window.partitionBy("stock", "yearmon")
    n_all = F.sum("n_rows").over(month)
    return partials.withColumns({
        "mu_v": F.sum(F.col("n_rows") * F.col("mean_volume")).over(month) / n_all,
        "mu_a": F.sum(F.col("n_rows") * F.col("mean_amount")).over(month) / n_all,
    })


def _merged_sums() -> dict[str, Column]:
    """Aggregates that add up the parts of a month.

    Squared deviations add up after moving each part's mean to the month's:
    M2 = sum(M2_i + n_i (mean_i - mean)^2).
    """
    return {
        **{c: F.sum(c) for c in ("n_rows", "volume", "amount", "zero_rows")},
        "mean_amount": F.max("mu_a"),
        "m2_amount": F.sum(F.col("m2_amount") + F.col("n_rows") * (F.col("mean_amount") - F.col("mu_a")) ** 2),
        "mean_volume": F.max("mu_v"),
        "m2_volume": F.sum(F.col("m2_volume") + F.col("n_rows") * (F.col("mean_volume") - F.col("mu_v")) ** 2),
    }


def monthly_figures(sums: DataFrame) -> DataFrame:
    """The :func:`monthly_activity` columns from one row of sums per (stock, yearmon)."""
    many = F.col("n_rows") >= 2
    return sums.select(
        "stock", "yearmon", "n_rows", "volume", "amount", "zero_rows",
        F.when(many, F.sqrt(F.col("m2_amount") / (F.col("n_rows") - 1))).alias("sd_amount"),
        F.when(many, F.sqrt(F.col("m2_volume") / (F.col("n_rows") - 1))).alias("sd_volume"),
    )


def spine_with_activity(spine: DataFrame, monthly: DataFrame) -> DataFrame:
    """Left join of the stock-month aggregate onto the spine."""
    return spine.join(monthly, ["stock", "yearmon"], "left")


def factor_cells(spine: DataFrame, monthly: DataFrame, changes: DataFrame,
                 trailing_mean: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every spine cell with the five factors and the shares in effect.

    ``trailing_mean`` divides the three-month volume by 3 (the average
    monthly volume) instead of using the sum. ``keep`` names further columns
    of ``monthly`` to carry along.
    """
    cells = spine_with_activity(spine, monthly).join(
        monthly_known_shares(changes), ["stock", "yearmon"], "left"
    )
    cells = carry_shares_forward(cells)
    w = Window.partitionBy("stock").orderBy("month_id")
    w3 = w.rowsBetween(-3, -1)
    vol3 = F.sum("volume").over(w3)
    rows3 = F.sum("n_rows").over(w3)
    if trailing_mean:
        vol3 = vol3 / F.lit(3.0)
    turn = F.when(rows3 > 0, ratio_or_null(vol3, F.col("shares")))
    dolvol = F.when(F.lag("n_rows", 2).over(w) > 0, ln_positive(F.lag("amount", 2).over(w)))
    zero = F.when(F.lag("n_rows", 1).over(w).isNotNull(), F.lag("zero_rows", 1).over(w))
    return cells.select(
        "stock", "yearmon", "month_id", "shares", "as_of",
        dolvol.alias("dolvol"),
        turn.alias("turn"),
        zero.cast("bigint").alias("zero"),
        F.col("sd_amount").alias("std_dolvol"),
        ratio_or_null(F.col("sd_volume"), F.col("shares")).alias("std_turn"),
        *keep,
    )


def informative(*cols: str):
    """True when any of the columns is non-null and not 0."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) != 0, F.lit(False))
    return cond


def factor_panel(cells: DataFrame, factors: tuple[str, ...] = FACTORS) -> DataFrame:
    """Keep cells where any requested factor is informative; project keys and factors.

    Requesting a subset lets Catalyst prune the aggregates and windows the
    other factors would need.
    """
    return cells.where(informative(*factors)).select("stock", "yearmon", *factors)


def volume_lags(spine: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly volume of the three previous calendar months for each spine cell."""
    w = Window.partitionBy("stock").orderBy("month_id")
    cells = spine_with_activity(spine, monthly)
    return cells.select(
        "stock", "yearmon",
        *[F.lag("volume", k).over(w).alias(f"volume_{k}") for k in (1, 2, 3)],
    )


def dolvol_price_times_volume(spine: DataFrame, monthly: DataFrame, trades: DataFrame) -> DataFrame:
    """dolvol variant: ln(volume of month t-2 x that month's last close).

    The close is the price of the trade row with the latest date in the
    month; several rows on that date are ordered by file landing time, path
    and row number, the latest winning.
    """
    closes = trades.groupBy("stock", "yearmon").agg(
        F.max_by("price", F.struct("trade_date", "loaded_at", "path", "row_no")).alias("close")
    )
    cells = spine_with_activity(spine, monthly).join(closes, ["stock", "yearmon"], "left")
    w = Window.partitionBy("stock").orderBy("month_id")
    pv = F.lag("volume", 2).over(w) * F.lag("close", 2).over(w)
    return cells.select(
        "stock", "yearmon",
        F.when(F.lag("n_rows", 2).over(w) > 0, ln_positive(pv)).alias("dolvol_pv"),
    )
