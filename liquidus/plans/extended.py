"""Queries for further factors, and for choosing among the characteristics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.functions import ln_positive
from liquidus.operators import characteristics as ch
from liquidus.operators import distributions, extended, factors, price_delay as delay, returns, selection
from liquidus.plans.characteristics import _index, _links, characteristics_panel
from liquidus.plans.inputs import DayInputs, Inputs
from liquidus.plans.panel import FACTOR_PANEL_SQL
from liquidus.plans.returns import SIZE_FACTOR_SQL
from liquidus.plans.strategies import ADJUSTED_PRICE_HISTORY_SQL
from liquidus.session import scratch_path
from liquidus.sources.sinks import write_factor_panel


def _delays(inp: Inputs) -> DataFrame:
    path = scratch_path(inp.spark, "weekly_closes")
    delay.weekly_closes(inp.latest_days).write.parquet(path)
    return delay.price_delay(inp.spark.read.parquet(path))


def price_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How slowly each stock's price takes in market news, by month."""
    return _delays(Inputs(spark, base_dir))


def extended_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year momentum, size within the industry, price delay and dividend factors, per factor panel row."""
    inp = DayInputs(spark, base_dir)
    figures = inp.monthly.join(returns.month_closes(inp.latest_days), ["stock", "yearmon"], "left")
    cells = factors.factor_cells(inp.calendar_spine, figures, inp.changes, keep=("close",))
    size = F.when(F.col("shares") > 0, ln_positive(F.col("close") * F.col("shares")))
    path = scratch_path(spark, "panel_sizes")
    write_factor_panel(cells.where(factors.informative(*factors.FACTORS)).select("stock", "yearmon", size.alias("size")), path)
    sizes = extended.size_within_industry(spark.read.parquet(path), inp.stock_industry, inp.industry_classes)
    found = extended.extended_factors(sizes, distributions.adjusted_prices(inp.latest_days, inp.distributions, inp.n_cells), inp.distributions)
    delays = _delays(inp).select("stock", "yearmon", F.col("delay").alias("pricedelay"))
    return found.join(delays, ["stock", "yearmon"], "left").select(
        "stock", "yearmon", "mom6m", "mve_ia", "pricedelay", "dy", "divi", "divo"
    )


def characteristic_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which characteristics carry independent information about next month's return."""
    path = scratch_path(spark, "monthly_products")
    selection.monthly_products(characteristics_panel(spark, base_dir), ch.CHARACTERISTICS).write.parquet(path)
    return selection.select_characteristics(spark.read.parquet(path), ch.CHARACTERISTICS)


# ----------------------------------------------------------------------------
# Reference statement (DuckDB) of the extended factors but the price delay, a
# regression on five columns that SQL cannot state.

EXTENDED_FACTORS_WITHOUT_DELAY_SQL = f"""WITH p0 AS MATERIALIZED ({FACTOR_PANEL_SQL}),
{_links().strip()},
sized AS MATERIALIZED (SELECT c.stock, c.yearmon, c.indcd, s.size FROM panel_class c LEFT JOIN ({SIZE_FACTOR_SQL}) s USING (stock, yearmon)),
peers AS (SELECT yearmon, indcd, avg(size) AS mean_size FROM sized GROUP BY yearmon, indcd),
closes AS MATERIALIZED (
  SELECT stock, year(trade_date) * 12 + month(trade_date) AS mi, arg_max(price, trade_date) AS price, arg_max(adj_price, trade_date) AS adj_price
  FROM ({ADJUSTED_PRICE_HISTORY_SQL}) GROUP BY ALL
),
paid AS MATERIALIZED (
  SELECT stkcd AS stock, year(exdt) * 12 + month(exdt) AS mi, cash / 10 AS cash FROM (
    SELECT * FROM distributions WHERE stkcd IS NOT NULL AND exdt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stkcd, exdt ORDER BY announced DESC NULLS LAST, notice_id DESC NULLS LAST) = 1
  ) WHERE cash > 0 AND isfinite(cash)
),
dividends AS (
  SELECT p.stock, p.yearmon, sum(d.cash) FILTER (WHERE {_index('p.yearmon')} - d.mi < 12) AS cash,
    count(*) FILTER (WHERE {_index('p.yearmon')} - d.mi < 12) AS n_now, count(*) FILTER (WHERE {_index('p.yearmon')} - d.mi >= 12) AS n_before
  FROM p0 p JOIN paid d ON d.stock = p.stock AND {_index('p.yearmon')} - d.mi BETWEEN 0 AND 23 GROUP BY p.stock, p.yearmon
)
SELECT p.stock, p.yearmon, e.adj_price / b.adj_price - 1 AS mom6m, s.size - i.mean_size AS mve_ia,
  coalesce(d.cash, 0) / t.price AS dy,
  CAST(coalesce(d.n_now > 0 AND d.n_before = 0, false) AS INTEGER) AS divi,
  CAST(coalesce(d.n_now = 0 AND d.n_before > 0, false) AS INTEGER) AS divo
FROM p0 p
LEFT JOIN sized s ON s.stock = p.stock AND s.yearmon = p.yearmon
LEFT JOIN peers i ON i.yearmon = s.yearmon AND i.indcd = s.indcd
LEFT JOIN closes t ON t.stock = p.stock AND t.mi = {_index('p.yearmon')}
LEFT JOIN closes e ON e.stock = p.stock AND e.mi = {_index('p.yearmon')} - 1
LEFT JOIN closes b ON b.stock = p.stock AND b.mi = {_index('p.yearmon')} - 6
LEFT JOIN dividends d ON d.stock = p.stock AND d.yearmon = p.yearmon
"""
