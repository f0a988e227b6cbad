"""The as-coded preset: the legacy factor definitions, reproduced exactly.

They are kept so results can be compared with outputs of the legacy
definitions during migration, defects included:

* months are positions on the observed axis, so a lag jumps calendar gaps
  and trades in months without any capital change are ignored;
* ``turn`` divides by the share count recorded in the month itself, 0 when
  there is none, so it is often infinite;
* ``zero`` counts all trade rows, not zero-volume ones;
* ``std_dolvol`` is the deviation of volume and ``std_turn`` of money;
* the final table is at trade-row grain, and its chained joins would repeat
  each row ``max(1, n(t-2))^2`` times. That fan-out is reported in
  ``n_copies`` instead of being materialised.

Every value still comes from the one stock-month aggregate and windows
partitioned by stock; the only row-level join attaches daily rows to their
own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import finite_or_zero, ln_ieee, ratio_ieee_zero_fill



def _by_stock():
    return Window.partitionBy("stock").orderBy("month_id")


def attach_rows(cells: DataFrame, rows: DataFrame, keys: list[str], has_rows: Column) -> DataFrame:
    """``cells LEFT JOIN rows`` on ``keys``, written so a hot key never lands in one task.

    A stock-month can hold a large share of all daily rows. Skewed sides are
    split at run time for inner joins, not for the non-preserved side of an
    outer join. The cells already know from the monthly aggregate whether
    they have rows (``has_rows``), so those take an inner join and the others
    get NULL row columns; the union equals the left outer join, and the daily
    rows are read once.
    """
    matched = cells.where(has_rows).join(rows, keys, "inner")
    missing = cells.where(~has_rows)
    extra = [c for c in rows.columns if c not in keys]
    for c, dtype in rows.select(*extra).dtypes:
        missing = missing.withColumn(c, F.lit(None).cast(dtype))
    return matched.unionByName(missing)


def trades_on_axis(trades: DataFrame, axis: DataFrame) -> DataFrame:
    """Trade rows whose month is on the (broadcast, month-bounded) axis, with month_id."""
    return trades.join(F.broadcast(axis), "yearmon")


def monthly_on_axis(monthly: DataFrame, axis: DataFrame) -> DataFrame:
    """Stock-month aggregates of axis months, with their axis month_id."""
    return monthly.join(F.broadcast(axis), "yearmon")


def daily_log_amount(trades: DataFrame, axis: DataFrame) -> DataFrame:
    """Per trade row on the axis: ln(amount) with IEEE edge cases, and month_id + 2."""
    t = trades_on_axis(trades, axis)
    return t.select(
        "path", "row_no", "stock", "month_id", "amount",
        ln_ieee(F.col("amount")).alias("dolvol"),
        (F.col("month_id") + 2).alias("month_id_2"),
    )


def daily_log_amount_lag2(turn_cells: DataFrame, trades: DataFrame, axis: DataFrame) -> DataFrame:
    """Each spine cell joined to every daily log-amount row of axis month t-2.

    ``turn_cells`` are the spine cells of :func:`turnover_cells`, whose
    ``n_lag2`` tells which cells have rows two axis months back. A cell
    without such rows appears once with NULL path, row_no and dolvol. The
    output grows with the trade rows, never with pairs of them.
    """
    daily = daily_log_amount(trades, axis).select(
        "stock", F.col("month_id_2").alias("month_id"), "path", "row_no", "dolvol"
    )
    cells = turn_cells.select("stock", "yearmon", "month_id", "n_lag2")
    return attach_rows(cells, daily, ["stock", "month_id"], F.col("n_lag2") > 0).select(
        "stock", "yearmon", "month_id", "path", "row_no", "dolvol"
    )


def zero_counts(monthly_axis: DataFrame) -> DataFrame:
    """Per (stock, month_id) with trades: the trade row count, and month_id + 1."""
    return monthly_axis.select(
        "stock", "month_id",
        F.col("n_rows").alias("zero"),
        (F.col("month_id") + 1).alias("month_id_1"),
    )


def volume_deviation(monthly_axis: DataFrame) -> DataFrame:
    """Per (stock, month_id): sample deviation of daily volume (the coded std_dolvol)."""
    return monthly_axis.select("stock", "month_id", F.col("sd_volume").alias("std_dolvol"))


def amount_deviation(monthly_axis: DataFrame) -> DataFrame:
    """Per (stock, month_id): sample deviation of daily money traded (the coded std_turn)."""
    return monthly_axis.select("stock", "month_id", F.col("sd_amount").alias("std_turn"))


def turnover_cells(spine: DataFrame, monthly_axis: DataFrame, shares_last_in_file: DataFrame) -> DataFrame:
    """Observed spine cells with lagged volumes, shares of the month and coded turn.

    Adds volume_1..3 (0 for missing months), shares (0 without a change that
    month), turn (x/0 = inf, 0/0 = 0), n (trade rows of t), n_lag1, n_lag2,
    sd_volume and sd_amount.
    """
    cells = (
        spine.join(monthly_axis.drop("yearmon"), ["stock", "month_id"], "left")
        .join(shares_last_in_file.select("stock", "yearmon", "shares"), ["stock", "yearmon"], "left")
    )
    lags = [F.coalesce(F.lag("volume", k).over(_by_stock()), F.lit(0.0)) for k in (1, 2, 3)]
    v = lags[0] + lags[1] + lags[2]
    shares = F.coalesce(F.col("shares"), F.lit(0.0))
    return cells.select(
        "stock", "yearmon", "month_id",
        lags[0].alias("volume_1"), lags[1].alias("volume_2"), lags[2].alias("volume_3"),
        shares.alias("shares"),
        ratio_ieee_zero_fill(v, shares).alias("turn"),
        F.coalesce(F.col("n_rows"), F.lit(0)).alias("n"),
        F.coalesce(F.lag("n_rows", 1).over(_by_stock()), F.lit(0)).alias("n_lag1"),
        F.coalesce(F.lag("n_rows", 2).over(_by_stock()), F.lit(0)).alias("n_lag2"),
        "sd_volume", "sd_amount",
    )


def trailing_turnover(turn_cells: DataFrame) -> DataFrame:
    """(stock, yearmon, month_id, shares, turn) of every observed spine cell."""
    return turn_cells.select("stock", "yearmon", "month_id", "shares", "turn")


def finite_panel(turn_cells: DataFrame) -> DataFrame:
    """The intermediate turnover panel with lag-one counts and amount deviation.

    Infinities, NaN and blanks are made 0, as the legacy definitions clear
    them before assembly. ``zero`` is the trade-row count of the previous axis month and
    ``n_copies`` the number of lag-two rows each cell would be repeated by.
    """
    return turn_cells.select(
        "stock", "yearmon", "month_id",
        "volume_1", "volume_2", "volume_3", "shares",
        finite_or_zero(F.col("turn")).alias("turn"),
        F.col("n_lag1").cast("bigint").alias("zero"),
        finite_or_zero(F.col("sd_amount")).alias("std_turn"),
        F.greatest(F.col("n_lag2"), F.lit(1)).cast("bigint").alias("n_copies"),
    )


def factor_table(turn_cells: DataFrame, trades: DataFrame, axis: DataFrame) -> DataFrame:
    """The coded final table: one row per trade row of each cell (or one), with n_copies.

    A row is kept when the sum of the five factors is not 0; a NaN sum
    (infinities cancelling) is kept.
    """
    daily = trades_on_axis(trades, axis).select("stock", "month_id", "amount")
    rows = attach_rows(turn_cells, daily, ["stock", "month_id"], F.col("n") > 0)
    amount = F.col("amount")
    dolvol = F.when(amount > 0, F.log(amount)).when(amount == 0, F.lit(float("-inf"))).otherwise(F.lit(0.0))
    small = F.col("n") < 2
    out = rows.select(
        "stock", "yearmon",
        dolvol.alias("dolvol"),
        "turn",
        F.col("n").cast("bigint").alias("zero"),
        F.when(small, F.lit(0.0)).otherwise(F.col("sd_volume")).alias("std_dolvol"),
        F.when(small, F.lit(0.0)).otherwise(F.col("sd_amount")).alias("std_turn"),
        (F.greatest(F.col("n_lag2"), F.lit(1)) * F.greatest(F.col("n_lag2"), F.lit(1))).cast("bigint").alias("n_copies"),
    )
    flag = F.col("dolvol") + F.col("turn") + F.col("zero") + F.col("std_dolvol") + F.col("std_turn")
    return out.where((flag != 0) | F.isnan(flag))
