"""Queries that build the monthly panel: axes, spines, factors and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.operators import as_coded as coded
from liquidus.operators import factors, releases
from liquidus.plans.inputs import Inputs
from liquidus.plans.sql_blocks import BASE, CODED_PANEL, PANEL, with_blocks
from liquidus.session import scratch_path
from liquidus.sources import sinks


def month_axis_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with any capital change, numbered densely from 0."""
    return Inputs(spark, base_dir).observed_axis


def month_axis_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar month from the first to the last in trades or changes, from 0."""
    return Inputs(spark, base_dir).bare_axis


def panel_spine_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stocks with a capital change x months of the observed axis."""
    return Inputs(spark, base_dir).observed_spine


def panel_spine_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stocks with a capital change x months of the calendar axis."""
    return Inputs(spark, base_dir).bare_spine


def trades_with_month_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid trade row with its observed-axis month number (NULL off the axis)."""
    inp = Inputs(spark, base_dir)
    return inp.trades.select("path", "row_no", "stock", "yearmon").join(
        F.broadcast(inp.observed_axis), "yearmon", "left"
    ).select("path", "row_no", "stock", "yearmon", "month_id")


def off_axis_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month missing from the observed axis: the trade rows and stocks it loses.

    Works on the stock-month aggregate, so distinct stocks need no second
    pass over the daily rows.
    """
    inp = Inputs(spark, base_dir)
    lost = inp.monthly.join(F.broadcast(inp.observed_axis.select("yearmon")), "yearmon", "left_anti")
    return lost.groupBy("yearmon").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stocks"),
    )


def volume_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volume one, two and three calendar months before each panel cell."""
    inp = Inputs(spark, base_dir)
    return factors.volume_lags(inp.calendar_spine, inp.monthly)


def dolvol(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln of money traded two calendar months earlier, per calendar panel cell."""
    return Inputs(spark, base_dir).factor_cells.select("stock", "yearmon", "dolvol")


def trailing_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume of the three previous months over the shares in effect, per panel cell."""
    return Inputs(spark, base_dir).factor_cells.select("stock", "yearmon", "turn")


def trailing_turnover_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing turnover with the three months' volume averaged instead of summed."""
    inp = Inputs(spark, base_dir)
    cells = factors.factor_cells(inp.calendar_spine, inp.monthly, inp.changes, trailing_mean=True)
    return cells.select("stock", "yearmon", F.col("turn").alias("turn_mean"))


def zero_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-volume trade rows of the previous calendar month, per panel cell."""
    return Inputs(spark, base_dir).factor_cells.select("stock", "yearmon", "zero")


def std_dolvol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of daily money traded within the month, per panel cell."""
    return Inputs(spark, base_dir).factor_cells.select("stock", "yearmon", "std_dolvol")


def std_turn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of daily volume within the month over shares in effect."""
    return Inputs(spark, base_dir).factor_cells.select("stock", "yearmon", "std_turn")


def dolvol_price_times_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """dolvol variant: ln(volume of t-2 x the last close of t-2)."""
    inp = Inputs(spark, base_dir)
    return factors.dolvol_price_times_volume(inp.calendar_spine, inp.monthly, inp.trades)


def factor_panel_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The factor panel as a lazy plan (cells with any informative factor)."""
    return Inputs(spark, base_dir).factor_panel


def factor_panel(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Compute the factor panel, write it as a table keyed by (stock, yearmon), return the table."""
    target = table_path or scratch_path(spark, "factor_panel")
    sinks.write_factor_panel(factor_panel_frame(spark, base_dir), target)
    return spark.read.parquet(target).select("stock", "yearmon", *factors.FACTORS)


def point_in_time_factor_panel(spark: SparkSession, base_dir: str, known_by: str = "2020-01-01 00:00:00") -> DataFrame:
    """The factor panel as it could have been known at a landing time.

    Trade rows and capital changes that landed later are left out at the scan,
    so re-exports, new stocks and new months after that time change nothing.
    """
    return Inputs(spark, base_dir, known_by).factor_panel


def factor_panel_changes(spark: SparkSession, base_dir: str, old: str = "2020-01-01 00:00:00",
                         new: str = "2021-01-01 00:00:00") -> DataFrame:
    """Panel cells that late exports and capital changes added, removed or altered between two landing times."""
    return releases.panel_changes(*(point_in_time_factor_panel(spark, base_dir, at) for at in (old, new)))


def factor_subset(spark: SparkSession, base_dir: str, subset: tuple[str, ...] = ("turn", "zero")) -> DataFrame:
    """Only the chosen factors, on cells where one of them is informative.

    Catalyst prunes the aggregates and windows of the factors left out.
    """
    return factors.factor_panel(Inputs(spark, base_dir).factor_cells, subset)


def panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: spine cells, kept panel rows and rows with each factor defined."""
    cells = Inputs(spark, base_dir).factor_cells
    kept = factors.informative(*factors.FACTORS)
    return cells.groupBy("yearmon").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(kept).alias("n_kept"),
        *[F.count_if(kept & F.col(f).isNotNull()).alias(f"n_{f}") for f in factors.FACTORS],
    )


def export_factor_csv(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the panel as CSV (header, byte-order mark, ordered by stock then month); return it read back."""
    target = out_path or scratch_path(spark, "factor_csv")
    frame = sinks.factor_export_frame(factor_panel_frame(spark, base_dir))
    sinks.write_csv_with_bom(frame, target, ("Stkcd", "Yearmon"))
    return sinks.read_csv_export(spark, target, sinks.FACTOR_EXPORT_SCHEMA)


# ----------------------------------------------------------------------------
# The as-coded preset


def dolvol_daily_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade row on the observed axis: ln(amount) and the month id shifted by two."""
    inp = Inputs(spark, base_dir)
    return coded.daily_log_amount(inp.trades, inp.observed_axis)


def dolvol_daily_lag2_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observed spine cell with every daily log-amount row of axis month t-2."""
    inp = Inputs(spark, base_dir)
    return coded.daily_log_amount_lag2(inp.coded_turn_cells, inp.trades, inp.observed_axis)


def trailing_turnover_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded turnover: three previous axis months' volume over the month's own share count."""
    return coded.trailing_turnover(Inputs(spark, base_dir).coded_turn_cells)


def zero_days_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded zero count: all trade rows of each axis month."""
    return coded.zero_counts(Inputs(spark, base_dir).monthly_on_axis)


def std_dolvol_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded std_dolvol: sample deviation of daily volume per axis month."""
    return coded.volume_deviation(Inputs(spark, base_dir).monthly_on_axis)


def std_turn_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded std_turn: sample deviation of daily money traded per axis month."""
    return coded.amount_deviation(Inputs(spark, base_dir).monthly_on_axis)


def finite_panel_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded intermediate panel with infinities and blanks made 0."""
    return coded.finite_panel(Inputs(spark, base_dir).coded_turn_cells)


def factor_panel_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded final factor table at trade-row grain, with n_copies."""
    inp = Inputs(spark, base_dir)
    return coded.factor_table(inp.coded_turn_cells, inp.trades, inp.observed_axis)


def export_factor_csv_as_coded(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the coded factor table as CSV with n_copies (copies not written out); return it read back."""
    target = out_path or scratch_path(spark, "factor_csv_as_coded")
    frame = sinks.factor_export_frame(factor_panel_as_coded(spark, base_dir), ("n_copies",))
    sinks.write_csv_with_bom(frame, target, ("Stkcd", "Yearmon"))
    return sinks.read_csv_export(spark, target, sinks.FACTOR_EXPORT_SCHEMA + ", n_copies bigint")


# ----------------------------------------------------------------------------
# Reference statements (DuckDB) restating each query from the raw tables.

_AXES = BASE + PANEL[4:6]

MONTH_AXIS_OBSERVED_SQL = with_blocks(*_AXES) + "SELECT yearmon, month_id FROM obs_axis"

MONTH_AXIS_CALENDAR_SQL = with_blocks(*_AXES) + "SELECT yearmon, month_id FROM cal_axis"

PANEL_SPINE_OBSERVED_SQL = with_blocks(*_AXES) + "SELECT stock, yearmon, month_id FROM obs_spine"

PANEL_SPINE_CALENDAR_SQL = with_blocks(*_AXES) + "SELECT stock, yearmon, month_id FROM cal_spine"

TRADES_WITH_MONTH_ID_SQL = with_blocks(*_AXES) + """
SELECT t.path, t.row_no, t.stock, t.yearmon, a.month_id
FROM trades t LEFT JOIN obs_axis a ON a.yearmon = t.yearmon
"""

OFF_AXIS_TRADES_SQL = with_blocks(*_AXES) + """
SELECT yearmon, count(*) AS n_rows, count(DISTINCT stock) AS n_stocks
FROM trades WHERE yearmon NOT IN (SELECT yearmon FROM obs_axis) GROUP BY yearmon
"""

VOLUME_LAGS_SQL = with_blocks(*_AXES) + """
SELECT s.stock, s.yearmon, m1.volume AS volume_1, m2.volume AS volume_2, m3.volume AS volume_3
FROM cal_spine s
LEFT JOIN monthly m1 ON m1.stock = s.stock AND m1.mi = s.mi - 1
LEFT JOIN monthly m2 ON m2.stock = s.stock AND m2.mi = s.mi - 2
LEFT JOIN monthly m3 ON m3.stock = s.stock AND m3.mi = s.mi - 3
"""

DOLVOL_SQL = with_blocks(*PANEL) + "SELECT stock, yearmon, dolvol FROM factor_cells"

TRAILING_TURNOVER_SQL = with_blocks(*PANEL) + "SELECT stock, yearmon, turn FROM factor_cells"

ZERO_DAYS_SQL = with_blocks(*PANEL) + "SELECT stock, yearmon, zero FROM factor_cells"

STD_DOLVOL_SQL = with_blocks(*PANEL) + "SELECT stock, yearmon, std_dolvol FROM factor_cells"

STD_TURN_SQL = with_blocks(*PANEL) + "SELECT stock, yearmon, std_turn FROM factor_cells"

TRAILING_TURNOVER_MEAN_SQL = with_blocks(*PANEL[:7]) + """
SELECT s.stock, s.yearmon,
  CASE WHEN e.shares IS NOT NULL AND e.shares <> 0
        AND coalesce(m1.n_rows, 0) + coalesce(m2.n_rows, 0) + coalesce(m3.n_rows, 0) > 0
       THEN (coalesce(m1.volume, 0) + coalesce(m2.volume, 0) + coalesce(m3.volume, 0)) / 3 / e.shares END AS turn_mean
FROM cal_spine s
JOIN shares_eff e ON e.stock = s.stock AND e.yearmon = s.yearmon
LEFT JOIN monthly m1 ON m1.stock = s.stock AND m1.mi = s.mi - 1
LEFT JOIN monthly m2 ON m2.stock = s.stock AND m2.mi = s.mi - 2
LEFT JOIN monthly m3 ON m3.stock = s.stock AND m3.mi = s.mi - 3
"""

DOLVOL_PRICE_TIMES_VOLUME_SQL = with_blocks(*_AXES) + """
, closes AS (
  SELECT stock, yearmon, price AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, yearmon
                                 ORDER BY trade_date DESC, loaded_at DESC, path DESC, row_no DESC) AS rn
    FROM trades
  ) WHERE rn = 1
)
SELECT s.stock, s.yearmon,
  CASE WHEN m2.n_rows > 0 AND m2.volume * c.close > 0 THEN ln(m2.volume * c.close) END AS dolvol_pv
FROM cal_spine s
LEFT JOIN monthly m2 ON m2.stock = s.stock AND m2.mi = s.mi - 2
LEFT JOIN closes c ON c.stock = m2.stock AND c.yearmon = m2.yearmon
"""

FACTOR_PANEL_SQL = with_blocks(*PANEL) + (
    "SELECT stock, yearmon, dolvol, turn, zero, std_dolvol, std_turn FROM factor_panel"
)


def _panel_known_by(time: str) -> str:
    """The factor panel's statement over the rows that landed by a time."""
    return FACTOR_PANEL_SQL.replace("FROM trade_cells t", f"FROM (SELECT * FROM trade_cells WHERE loaded_at <= '{time}') t").replace(
        "FROM capchg_cells c", f"FROM (SELECT * FROM capchg_feed WHERE loaded_at <= '{time}') c"
    )


POINT_IN_TIME_FACTOR_PANEL_SQL = _panel_known_by("2020-01-01 00:00:00")

FACTOR_PANEL_CHANGES_SQL = f"""
WITH old AS MATERIALIZED ({POINT_IN_TIME_FACTOR_PANEL_SQL}),
new AS MATERIALIZED ({_panel_known_by("2021-01-01 00:00:00")}),
both_sides AS (
  SELECT coalesce(o.stock, n.stock) AS stock, coalesce(o.yearmon, n.yearmon) AS yearmon,
    CASE WHEN o.stock IS NULL THEN 'added' WHEN n.stock IS NULL THEN 'removed'
         WHEN {" OR ".join(f"(o.{f} IS NULL) <> (n.{f} IS NULL) OR coalesce(abs(o.{f} - n.{f}) > 1e-6 * greatest(abs(o.{f}), abs(n.{f})), false)" for f in factors.FACTORS)}
         THEN 'changed' END AS change,
    {", ".join(f"{side[0]}.{f} AS {side}_{f}" for side in ("old", "new") for f in factors.FACTORS)}
  FROM old o FULL JOIN new n ON n.stock = o.stock AND n.yearmon = o.yearmon
)
SELECT * FROM both_sides WHERE change IS NOT NULL
"""

FACTOR_SUBSET_SQL = with_blocks(*PANEL) + """
SELECT stock, yearmon, turn, zero FROM factor_cells
WHERE coalesce(turn <> 0, false) OR coalesce(zero <> 0, false)
"""

PANEL_COVERAGE_SQL = with_blocks(*PANEL) + """
SELECT c.yearmon, count(*) AS n_cells, count(p.stock) AS n_kept,
  count(p.dolvol) AS n_dolvol, count(p.turn) AS n_turn, count(p.zero) AS n_zero,
  count(p.std_dolvol) AS n_std_dolvol, count(p.std_turn) AS n_std_turn
FROM factor_cells c LEFT JOIN factor_panel p ON p.stock = c.stock AND p.yearmon = c.yearmon
GROUP BY c.yearmon
"""

EXPORT_FACTOR_CSV_SQL = with_blocks(*PANEL) + """
SELECT stock AS Stkcd, yearmon AS Yearmon, dolvol, turn, zero, std_dolvol, std_turn FROM factor_panel
"""

DOLVOL_DAILY_AS_CODED_SQL = with_blocks(*CODED_PANEL) + """
SELECT path, row_no, stock, month_id, amount,
  CASE WHEN amount > 0 THEN ln(amount) WHEN amount = 0 THEN CAST('-inf' AS DOUBLE) ELSE CAST('nan' AS DOUBLE) END AS dolvol,
  month_id + 2 AS month_id_2
FROM axis_trades
"""

DOLVOL_DAILY_LAG2_AS_CODED_SQL = with_blocks(*CODED_PANEL) + """
SELECT s.stock, s.yearmon, s.month_id, t.path, t.row_no,
  CASE WHEN t.amount > 0 THEN ln(t.amount) WHEN t.amount = 0 THEN CAST('-inf' AS DOUBLE)
       WHEN t.amount < 0 THEN CAST('nan' AS DOUBLE) END AS dolvol
FROM obs_spine s LEFT JOIN axis_trades t ON t.stock = s.stock AND t.month_id = s.month_id - 2
"""

TRAILING_TURNOVER_AS_CODED_SQL = with_blocks(*CODED_PANEL) + (
    "SELECT stock, yearmon, month_id, shares, turn FROM coded_turn"
)

ZERO_DAYS_AS_CODED_SQL = with_blocks(*CODED_PANEL) + """
SELECT stock, month_id, count(*) AS zero, month_id + 1 AS month_id_1 FROM axis_trades GROUP BY stock, month_id
"""

STD_DOLVOL_AS_CODED_SQL = with_blocks(*CODED_PANEL) + """
SELECT stock, month_id, stddev_samp(volume) AS std_dolvol FROM axis_trades GROUP BY stock, month_id
"""

STD_TURN_AS_CODED_SQL = with_blocks(*CODED_PANEL) + """
SELECT stock, month_id, stddev_samp(amount) AS std_turn FROM axis_trades GROUP BY stock, month_id
"""

FACTOR_PANEL_AS_CODED_SQL = with_blocks(*CODED_PANEL) + """
, coded_rows AS (
  SELECT c.stock, c.yearmon,
    CASE WHEN t.amount > 0 THEN ln(t.amount) WHEN t.amount = 0 THEN CAST('-inf' AS DOUBLE) ELSE 0.0 END AS dolvol,
    c.turn,
    CAST(c.n AS BIGINT) AS zero,
    CASE WHEN c.n < 2 THEN 0.0 ELSE c.sd_volume END AS std_dolvol,
    CASE WHEN c.n < 2 THEN 0.0 ELSE c.sd_amount END AS std_turn,
    CAST(greatest(c.n_lag2, 1) * greatest(c.n_lag2, 1) AS BIGINT) AS n_copies
  FROM coded_turn c LEFT JOIN axis_trades t ON t.stock = c.stock AND t.month_id = c.month_id
)
SELECT * FROM coded_rows
WHERE dolvol + turn + zero + std_dolvol + std_turn <> 0 OR isnan(dolvol + turn + zero + std_dolvol + std_turn)
"""

EXPORT_FACTOR_CSV_AS_CODED_SQL = FACTOR_PANEL_AS_CODED_SQL.replace(
    "SELECT * FROM coded_rows",
    "SELECT stock AS Stkcd, yearmon AS Yearmon, dolvol, turn, zero, std_dolvol, std_turn, n_copies FROM coded_rows",
)
