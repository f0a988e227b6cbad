"""Queries for judging strategies: adjusted prices, a market index to compare with, and a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liquidus.operators import backtest, distributions, market_index as index, returns
from liquidus.plans.characteristics import walk_forward_forecast
from liquidus.plans.ingest import LATEST_TRADE_PER_DAY_SQL
from liquidus.plans.inputs import DayInputs, Inputs
from liquidus.plans.returns import DAILY_RETURNS_SQL, SIZE_FACTOR_SQL
from liquidus.session import scratch_path


def adjusted_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily prices and returns that count cash dividends and bonus shares."""
    inp = Inputs(spark, base_dir)
    return distributions.adjusted_prices(inp.latest_days, inp.distributions, inp.n_cells)


def market_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index of the 300 largest of the more liquid stocks, with dividends."""
    inp = DayInputs(spark, base_dir)
    values = returns.size_factor(inp.latest_days, inp.shares_in_effect)
    return index.market_index(inp.latest_days, values, distributions.adjusted_prices(inp.latest_days, inp.distributions, inp.n_cells))


def forecast_backtest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Monthly result of a long-short portfolio on the return forecasts.

    Months are written to ``table_path`` (or a fresh folder below the checkpoint
    folder), and the Sharpe ratio and largest drawdown of the whole period to
    the same path ending in ``_summary``.
    """
    target = (table_path or scratch_path(spark, "backtest")).rstrip("/")
    backtest.long_short_backtest(walk_forward_forecast(spark, base_dir)).write.parquet(target)
    months = spark.read.parquet(target)
    backtest.backtest_summary(months).write.parquet(f"{target}_summary")
    return months


def forecast_backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised Sharpe ratio and largest drawdown of the portfolio on the return forecasts."""
    return backtest.backtest_summary(forecast_backtest(spark, base_dir))


# ----------------------------------------------------------------------------
# Reference statements (DuckDB) restating each query from the raw tables.

ADJUSTED_PRICE_HISTORY_SQL = f"""WITH r AS MATERIALIZED ({DAILY_RETURNS_SQL}),
notices AS (
  SELECT * FROM distributions WHERE stkcd IS NOT NULL AND exdt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stkcd, exdt ORDER BY announced DESC NULLS LAST, notice_id DESC NULLS LAST) = 1
),
due AS (
  SELECT stock, trade_date, sum(coalesce(cash, 0) / 10) AS d, sum(coalesce(bonus, 0) / 10) AS b
  FROM (SELECT n.stkcd AS stock, min(r.trade_date) AS trade_date, any_value(n.cash) AS cash, any_value(n.bonus) AS bonus
        FROM notices n JOIN r ON r.stock = n.stkcd AND r.trade_date >= n.exdt GROUP BY n.stkcd, n.exdt)
  GROUP BY stock, trade_date
),
stepped AS (
  SELECT r.*, CASE WHEN prev_price IS NULL OR d IS NULL OR d < 0 OR b < 0 OR NOT isfinite(d) OR NOT isfinite(b) OR d >= prev_price
    THEN 1.0 ELSE (prev_price - d) / (prev_price * (1 + b)) END AS step
  FROM r LEFT JOIN due USING (stock, trade_date)
),
carried AS (
  SELECT *, coalesce(product(step) OVER (
    PARTITION BY stock ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM stepped
)
SELECT stock, trade_date, price, factor, price * factor AS adj_price, price / (prev_price * step) - 1 AS total_ret FROM carried
"""

MARKET_INDEX_SQL = f"""WITH adjusted AS MATERIALIZED ({ADJUSTED_PRICE_HISTORY_SQL}),
valued AS MATERIALIZED (SELECT *, (yearmon // 100) * 12 + yearmon % 100 - 1 AS mi FROM ({SIZE_FACTOR_SQL})),
traded AS (
  SELECT stock, (year(trade_date) * 12 + month(trade_date) - 1) // 6 AS half, avg(amount) AS traded
  FROM ({LATEST_TRADE_PER_DAY_SQL}) GROUP BY ALL
),
liquid AS (
  SELECT v.stock, t.half + 1 AS half, v.market_value FROM valued v JOIN traded t ON t.stock = v.stock AND t.half * 6 + 5 = v.mi
  QUALIFY row_number() OVER (PARTITION BY t.half ORDER BY t.traded DESC, v.stock) <= ceil(count(*) OVER (PARTITION BY t.half) / 2)
),
members AS (SELECT * FROM liquid QUALIFY row_number() OVER (PARTITION BY half ORDER BY market_value DESC, stock) <= 300),
daily AS (
  SELECT a.trade_date, count(*) AS n_members, sum(v.market_value * a.total_ret) / sum(v.market_value) AS index_ret
  FROM adjusted a
  JOIN valued v ON v.stock = a.stock AND v.mi = year(a.trade_date) * 12 + month(a.trade_date) - 2
  JOIN members m ON m.stock = a.stock AND m.half = (v.mi + 1) // 6
  WHERE a.total_ret IS NOT NULL GROUP BY a.trade_date
)
SELECT *, 1000 * product(1 + index_ret) OVER (ORDER BY trade_date) AS level FROM daily
"""
