"""Queries over the ingest: file discovery, cleaned rows, quarantine and data-quality reports.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liquidus.operators import cleaning, completeness, dedup, shares
from liquidus.plans.inputs import Inputs
from liquidus.plans.sql_blocks import BASE, LATEST, MONTHLY, PANEL, with_blocks
from liquidus.session import scratch_path
from liquidus.sources.discovery import require_workbooks
from liquidus.sources.sinks import read_trade_snapshot, write_trade_snapshot


def discover_trade_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows (path, bytes, modified) of the trade workbooks the ingest reads."""
    return Inputs(spark, base_dir).discovered


def ingest_trade_workbooks(spark: SparkSession, base_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Clean the read workbooks' rows, write the year-partitioned snapshot and return it.

    Fails with an error naming the folder and prefix when no workbook
    matches the file rules. Without ``snapshot_path`` the snapshot goes to a
    fresh folder under the session's checkpoint folder. Rejected rows are
    quarantined in the same write, with their reason, and read with
    :func:`liquidus.sources.sinks.read_rejected_rows`. Reading the written
    snapshot back also cuts the lineage for whatever runs on it next.
    """
    inp = Inputs(spark, base_dir)
    require_workbooks(inp.discovered, base_dir)
    target = snapshot_path or scratch_path(spark, "trade_snapshot")
    write_trade_snapshot(inp.classified, target)
    return read_trade_snapshot(spark, target)


def cleaned_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned trade rows as a lazy plan, without writing the snapshot."""
    return Inputs(spark, base_dir).trades.select(*cleaning.TRADE_COLUMNS)


def trade_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected non-label rows of read workbooks with the first reason that applies."""
    return cleaning.quarantined_trades(Inputs(spark, base_dir).classified)


def workbook_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per read workbook: label, valid, bad and blank-measure row counts and date range."""
    c = Inputs(spark, base_dir).classified
    valid = ~F.col("is_label") & F.col("reason").isNull()
    return c.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_label")).alias("n_label"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~F.col("is_label") & F.col("reason").isNotNull()).alias("n_bad"),
        F.count_if(valid & F.col("blank_measure")).alias("n_blank"),
        F.min(F.when(valid, F.col("trade_date"))).alias("first_date"),
        F.max(F.when(valid, F.col("trade_date"))).alias("last_date"),
        F.max("loaded_at").alias("loaded_at"),
    )


def ingest_capital_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed capital-change rows, two leading rows of each file skipped, bad rows quarantined."""
    return Inputs(spark, base_dir).changes


def capital_change_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capital-change rows rejected for a blank code or a bad date."""
    return cleaning.quarantined_changes(Inputs(spark, base_dir).capchg_cells)


def duplicate_stock_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-days in more than one valid row, and whether the copies disagree."""
    return dedup.duplicate_stock_days(Inputs(spark, base_dir).trades)


def latest_trade_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stock and day, from the most recently landed file."""
    return Inputs(spark, base_dir).latest_days.drop("loaded_at")


def unmatched_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stocks with trades but no capital changes, or changes but no trades."""
    inp = Inputs(spark, base_dir)
    traded = inp.monthly.groupBy("stock").agg(F.sum("n_rows").alias("n_trades"))
    changed = inp.changes.groupBy("stock").agg(F.count(F.lit(1)).alias("n_changes"))
    both = traded.join(changed, "stock", "full_outer")
    return both.where(F.col("n_trades").isNull() | F.col("n_changes").isNull()).select(
        "stock",
        F.when(F.col("n_changes").isNull(), F.lit("trades_only")).otherwise(F.lit("changes_only")).alias("side"),
        F.coalesce("n_trades", "n_changes").cast("bigint").alias("n_rows"),
    )


def share_order_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-months whose last change in file order is not the latest by date."""
    return shares.share_order_conflicts(Inputs(spark, base_dir).changes)


def monthly_shares_last_in_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share count per stock-month with a change: last in file order, NULL made 0."""
    return shares.monthly_shares_last_in_file(Inputs(spark, base_dir).changes)


def monthly_shares_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share count per stock-month with a change: the latest by change date."""
    return shares.monthly_shares_latest(Inputs(spark, base_dir).changes)


def shares_in_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share count carried forward to every calendar panel cell."""
    return Inputs(spark, base_dir).shares_in_effect


def zero_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trade rows with (is_zero = 1) and without (0) zero volume."""
    t = Inputs(spark, base_dir).trades
    return t.groupBy(F.when(F.col("volume") == 0, 1).otherwise(0).alias("is_zero")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, shares and money traded, and zero-volume rows per stock-month."""
    m = Inputs(spark, base_dir).monthly
    return m.select("stock", "yearmon", "n_rows", "volume", "amount", "zero_rows")


def stock_month_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock-month: rows with copies, and day-level activity after de-duplication."""
    inp = Inputs(spark, base_dir)
    return dedup.stock_days(inp.trades, inp.n_cells).groupBy("stock", "yearmon").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("day_volume") == 0).alias("zero_days"),
        F.sum("day_volume").alias("volume"),
        F.sum("day_amount").alias("amount"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("price", "trade_date").alias("last_price"),
    )


def missing_trade_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-months whose daily records are incomplete, with the days that are missing."""
    path = scratch_path(spark, "traded_days")
    Inputs(spark, base_dir).trades.select("stock", "trade_date").distinct().write.parquet(path)
    return completeness.missing_trade_days(spark.read.parquet(path))


def market_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market-wide stocks, days, volume, money and zero stock-days per month."""
    d = Inputs(spark, base_dir).latest_days
    return d.groupBy("yearmon").agg(
        F.count_distinct("stock").alias("n_stocks"),
        F.count_distinct("trade_date").alias("n_days"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("volume") == 0).alias("zero_stock_days"),
    )


def stock_trading_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last trading day per stock, with day, zero-day and month counts."""
    d = Inputs(spark, base_dir).latest_days
    return d.groupBy("stock").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("volume") == 0).alias("zero_days"),
        F.count_distinct("yearmon").alias("n_months"),
    )


def suspension_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive zero-volume days per stock (gaps in dates ignored).

    Gaps and islands: within a run, the row number over all of a stock's
    days and the row number over its zero days grow together, so their
    difference labels the run. Windows are per stock over de-duplicated
    days, bounded by the calendar.
    """
    d = Inputs(spark, base_dir).latest_days.select("stock", "trade_date", "volume")
    is_zero = F.col("volume") == 0
    w_all = Window.partitionBy("stock").orderBy("trade_date")
    w_kind = Window.partitionBy("stock", "z").orderBy("trade_date")
    runs = (
        d.withColumn("z", is_zero)
        .withColumn("grp", F.row_number().over(w_all) - F.row_number().over(w_kind))
        .where(F.col("z"))
    )
    return runs.groupBy("stock", "grp").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
    ).drop("grp")


# ----------------------------------------------------------------------------
# Reference statements (DuckDB) restating each query from the raw tables.


MISSING_TRADE_DAYS_SQL = with_blocks(*BASE, LATEST) + """
, spans AS (SELECT stock, min(trade_date) AS lo, max(trade_date) AS hi FROM latest GROUP BY stock),
expected AS (
  SELECT s.stock, m.trade_date FROM spans s
  JOIN (SELECT DISTINCT trade_date FROM latest) m ON m.trade_date BETWEEN s.lo AND s.hi
)
SELECT e.stock, CAST(year(e.trade_date) * 100 + month(e.trade_date) AS INTEGER) AS yearmon, count(*) AS n_expected,
  count(*) FILTER (WHERE l.stock IS NULL) AS n_missing,
  min(e.trade_date) FILTER (WHERE l.stock IS NULL) AS first_missing,
  max(e.trade_date) FILTER (WHERE l.stock IS NULL) AS last_missing
FROM expected e LEFT JOIN latest l ON l.stock = e.stock AND l.trade_date = e.trade_date
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE l.stock IS NULL) > 0
"""

DISCOVER_TRADE_WORKBOOKS_SQL = with_blocks(BASE[0]) + "SELECT path, bytes, modified FROM read_files"

CLEANED_TRADES_SQL = with_blocks(*BASE) + (
    "SELECT stock, trade_date, price, volume, amount, trdsta, path, row_no, year, month, date_key, yearmon "
    "FROM trades"
)

TRADE_ROW_QUARANTINE_SQL = with_blocks(*BASE[:2]) + (
    "SELECT path, row_no, reason, stkcd, trddt FROM classified WHERE NOT is_label AND reason IS NOT NULL"
)

WORKBOOK_QUALITY_REPORT_SQL = with_blocks(*BASE) + """
SELECT c.path,
  count(*) AS n_rows,
  count(*) FILTER (WHERE c.is_label) AS n_label,
  count(*) FILTER (WHERE NOT c.is_label AND c.reason IS NULL) AS n_valid,
  count(*) FILTER (WHERE NOT c.is_label AND c.reason IS NOT NULL) AS n_bad,
  (SELECT count(*) FROM trades t WHERE t.path = c.path AND t.blank_measure) AS n_blank,
  (SELECT min(trade_date) FROM trades t WHERE t.path = c.path) AS first_date,
  (SELECT max(trade_date) FROM trades t WHERE t.path = c.path) AS last_date,
  max(c.loaded_at) AS loaded_at
FROM classified c GROUP BY c.path
"""

INGEST_CAPITAL_CHANGES_SQL = with_blocks(*BASE) + (
    "SELECT stock, change_date, shares, total_shares, path, row_no, yearmon FROM changes"
)

DUPLICATE_STOCK_DAYS_SQL = with_blocks(*BASE) + """
SELECT stock, trade_date, count(*) AS n_rows, count(DISTINCT path) AS n_files,
  count(DISTINCT (price, volume, amount)) AS n_versions,
  count(DISTINCT (price, volume, amount)) > 1 AS conflicting
FROM trades GROUP BY stock, trade_date HAVING count(*) >= 2
"""

LATEST_TRADE_PER_DAY_SQL = with_blocks(*BASE, LATEST) + (
    "SELECT stock, trade_date, price, volume, amount, trdsta, path, row_no, yearmon FROM latest"
)

UNMATCHED_STOCKS_SQL = with_blocks(*BASE) + """
SELECT stock, 'trades_only' AS side, count(*) AS n_rows FROM trades
WHERE stock NOT IN (SELECT stock FROM changes) GROUP BY stock
UNION ALL
SELECT stock, 'changes_only' AS side, count(*) AS n_rows FROM changes
WHERE stock NOT IN (SELECT stock FROM trades) GROUP BY stock
"""

SHARE_ORDER_CONFLICTS_SQL = with_blocks(*BASE) + """
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY stock, yearmon ORDER BY path DESC, row_no DESC) AS rf,
    row_number() OVER (PARTITION BY stock, yearmon ORDER BY change_date DESC, path DESC, row_no DESC) AS rd,
    count(*) OVER (PARTITION BY stock, yearmon) AS n_changes
  FROM changes
)
SELECT f.stock, f.yearmon, f.n_changes, f.shares AS file_shares, f.change_date AS file_date,
  d.shares AS latest_shares, d.change_date AS latest_date
FROM ranked f JOIN ranked d ON d.stock = f.stock AND d.yearmon = f.yearmon AND d.rd = 1
WHERE f.rf = 1 AND (f.path <> d.path OR f.row_no <> d.row_no)
"""

MONTHLY_SHARES_LAST_IN_FILE_SQL = with_blocks(*BASE) + """
SELECT stock, yearmon, coalesce(shares, 0.0) AS shares, change_date FROM (
  SELECT *, row_number() OVER (PARTITION BY stock, yearmon ORDER BY path DESC, row_no DESC) AS rn FROM changes
) WHERE rn = 1
"""

MONTHLY_SHARES_LATEST_SQL = with_blocks(*BASE) + """
SELECT stock, yearmon, shares, change_date FROM (
  SELECT *, row_number() OVER (PARTITION BY stock, yearmon ORDER BY change_date DESC, path DESC, row_no DESC) AS rn
  FROM changes
) WHERE rn = 1
"""

ZERO_HISTOGRAM_SQL = with_blocks(*BASE) + """
SELECT CAST(CASE WHEN volume = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_zero, count(*) AS n_rows
FROM trades GROUP BY 1
"""

MONTHLY_VOLUME_SQL = with_blocks(*BASE, MONTHLY) + (
    "SELECT stock, yearmon, n_rows, volume, amount, zero_rows FROM monthly"
)

STOCK_MONTH_ACTIVITY_SQL = with_blocks(*BASE, LATEST) + """
SELECT t.stock, t.yearmon, t.n_rows, l.n_days, l.zero_days, l.volume, l.amount, l.first_date, l.last_date,
  (SELECT price FROM latest x WHERE x.stock = t.stock AND x.trade_date = l.last_date) AS last_price
FROM (SELECT stock, yearmon, count(*) AS n_rows FROM trades GROUP BY 1, 2) t
JOIN (SELECT stock, yearmon, count(*) AS n_days, count(*) FILTER (WHERE volume = 0) AS zero_days,
        sum(volume) AS volume, sum(amount) AS amount, min(trade_date) AS first_date, max(trade_date) AS last_date
      FROM latest GROUP BY 1, 2) l ON l.stock = t.stock AND l.yearmon = t.yearmon
"""

MARKET_MONTHLY_TOTALS_SQL = with_blocks(*BASE, LATEST) + """
SELECT yearmon, count(DISTINCT stock) AS n_stocks, count(DISTINCT trade_date) AS n_days,
  sum(volume) AS volume, sum(amount) AS amount, count(*) FILTER (WHERE volume = 0) AS zero_stock_days
FROM latest GROUP BY yearmon
"""

STOCK_TRADING_SPAN_SQL = with_blocks(*BASE, LATEST) + """
SELECT stock, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
  count(*) FILTER (WHERE volume = 0) AS zero_days, count(DISTINCT yearmon) AS n_months
FROM latest GROUP BY stock
"""

SUSPENSION_SPELLS_SQL = with_blocks(*BASE, LATEST) + """
, ordered AS (
  SELECT stock, trade_date, volume = 0 AS z,
    CASE WHEN volume = 0 AND coalesce(lag(volume) OVER (PARTITION BY stock ORDER BY trade_date) <> 0, true)
         THEN 1 ELSE 0 END AS starts
  FROM latest
),
labelled AS (
  SELECT *, sum(starts) OVER (PARTITION BY stock ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS spell
  FROM ordered
)
SELECT stock, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_days
FROM labelled WHERE z GROUP BY stock, spell
"""

SHARES_IN_EFFECT_SQL = with_blocks(*PANEL[:7]) + "SELECT stock, yearmon, shares, as_of FROM shares_eff"

CAPITAL_CHANGE_QUARANTINE_SQL = with_blocks(*BASE[:4]) + """
SELECT path, row_no, CASE WHEN stkcd IS NULL OR trim(stkcd) = '' THEN 'missing_code' ELSE 'bad_date' END AS reason,
  stkcd, shrchgdt
FROM change_rows WHERE stkcd IS NULL OR trim(stkcd) = '' OR d IS NULL
"""
