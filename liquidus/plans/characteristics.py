"""Queries that bring all characteristics together and forecast returns from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liquidus.operators import characteristics as ch
from liquidus.operators import forecast
from liquidus.operators.industry import with_class
from liquidus.plans.industry import _LINKS
from liquidus.plans.inputs import DayInputs
from liquidus.plans.panel import FACTOR_PANEL_SQL
from liquidus.plans.returns import (
    AMIHUD_ILLIQUIDITY_SQL,
    BETA_IDIOVOL_SQL,
    MAX_DAILY_RETURN_SQL,
    MOMENTUM_12_1_SQL,
    MOMENTUM_1M_SQL,
    MONTHLY_RETURNS_SQL,
    RETURN_VOLATILITY_SQL,
    SIZE_FACTOR_SQL,
    ZEROTRADE_TURNOVER_ADJUSTED_SQL,
)
from liquidus.session import scratch_path
from liquidus.sources.sinks import write_factor_panel


def _raw_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """All characteristics as measured, per factor panel row."""
    inp = DayInputs(spark, base_dir)
    raw = ch.raw_characteristics(inp.calendar_spine, inp.monthly, inp.stock_days, inp.changes)
    return ch.with_industry_momentum(with_class(raw, inp.stock_industry, inp.industry_classes))


def further_base_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Momentum change, long-term reversal, share issuance and industry momentum, per factor panel row."""
    return _raw_panel(spark, base_dir).select("stock", "yearmon", *ch.FURTHER_FACTORS)


def characteristics_panel(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The table to train return models on: scaled characteristics, section and next month's return.

    It is written to ``table_path``, or to a fresh folder below the session's
    checkpoint folder, and returned as read from there.
    """
    target = table_path or scratch_path(spark, "characteristics_panel")
    write_factor_panel(ch.scaled_characteristics(_raw_panel(spark, base_dir)), target)
    return spark.read.parquet(target)


def walk_forward_forecast(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Forecasts of next month's return by models trained on all earlier years.

    Forecasts are written to ``table_path`` (or a fresh folder below the
    checkpoint folder), and each year's accuracy to the same path ending in
    ``_accuracy``.
    """
    target = table_path or scratch_path(spark, "return_forecasts")
    write_factor_panel(forecast.walk_forward_forecasts(characteristics_panel(spark, base_dir), ch.CHARACTERISTICS), target)
    forecasts = spark.read.parquet(target)
    forecast.out_of_sample_accuracy(forecasts).write.parquet(f"{target.rstrip('/')}_accuracy")
    return forecasts


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's out-of-sample R-squared of the return forecasts against a forecast of 0."""
    return forecast.out_of_sample_accuracy(walk_forward_forecast(spark, base_dir))


# ----------------------------------------------------------------------------
# Reference statements (DuckDB), composed of those of the single characteristics.


def _index(column: str) -> str:
    return f"(({column} // 100) * 12 + {column} % 100)"


def _links() -> str:
    """The industry blocks as statements over the factor panel ``p0``."""
    return _LINKS.replace("FROM factor_panel p", "FROM p0 p")


def _growth(first: int, last: int) -> str:
    """Return over months t-first to t-last by multiplying monthly returns."""
    return f"""(SELECT CASE WHEN count(*) = {first - last + 1} THEN product(1 + m.ret) - 1 END FROM mret m
    WHERE m.stock = p.stock AND {_index('m.yearmon')} BETWEEN {_index('p.yearmon')} - {first} AND {_index('p.yearmon')} - {last})"""


_FURTHER = f"""WITH p0 AS MATERIALIZED ({FACTOR_PANEL_SQL}),
mret AS MATERIALIZED ({MONTHLY_RETURNS_SQL}),
mom12 AS MATERIALIZED ({MOMENTUM_12_1_SQL}),
eff AS MATERIALIZED ({SIZE_FACTOR_SQL.split("SELECT c.stock, c.yearmon, c.close")[0]} SELECT stock, yearmon, shares FROM shares_eff),
{_links().strip()},
peers AS (
  SELECT c.yearmon, c.indcd, avg(m.mom12m) AS indmom FROM panel_class c
  JOIN mom12 m ON m.stock = c.stock AND m.yearmon = c.yearmon WHERE c.indcd IS NOT NULL GROUP BY c.yearmon, c.indcd
),
further AS MATERIALIZED (
  SELECT p.stock, p.yearmon, {_growth(6, 1)} - {_growth(12, 7)} AS chmom, {_growth(36, 13)} AS mom36m,
    CASE WHEN now.shares <> 0 AND ago.shares <> 0 THEN now.shares / ago.shares - 1 END AS chcsho, i.indmom, c.section
  FROM p0 p
  LEFT JOIN eff now ON now.stock = p.stock AND now.yearmon = p.yearmon
  LEFT JOIN eff ago ON ago.stock = p.stock AND ago.yearmon = p.yearmon - 100
  LEFT JOIN panel_class c ON c.stock = p.stock AND c.yearmon = p.yearmon
  LEFT JOIN peers i ON i.yearmon = c.yearmon AND i.indcd = c.indcd
)
"""

FURTHER_BASE_FACTORS_SQL = _FURTHER + "SELECT stock, yearmon, chmom, mom36m, chcsho, indmom FROM further"

_SINGLE = {
    "size": SIZE_FACTOR_SQL,
    "mom1m": MOMENTUM_1M_SQL,
    "retvol": RETURN_VOLATILITY_SQL,
    "maxret": MAX_DAILY_RETURN_SQL,
    "ill": AMIHUD_ILLIQUIDITY_SQL,
    "zerotrade": ZEROTRADE_TURNOVER_ADJUSTED_SQL,
    "market": BETA_IDIOVOL_SQL,
}

_ROUNDED = {c: f"round({c}, 10)" for c in ch.ROUNDED}

CHARACTERISTICS_PANEL_SQL = (
    _FURTHER
    + "".join(f", t_{name} AS MATERIALIZED ({sql})" for name, sql in _SINGLE.items())
    + """, joined AS MATERIALIZED (
  SELECT * FROM p0 LEFT JOIN further USING (stock, yearmon) LEFT JOIN mom12 USING (stock, yearmon)
"""
    + "".join(f"  LEFT JOIN t_{name} USING (stock, yearmon)\n" for name in _SINGLE)
    + "), long AS ("
    + " UNION ALL ".join(
        f"SELECT stock, yearmon, '{c}' AS name, CAST({_ROUNDED.get(c, c)} AS DOUBLE) AS value FROM joined" for c in ch.CHARACTERISTICS
    )
    + f"""), ranked AS (
  SELECT stock, yearmon, name,
    CASE WHEN count(*) OVER (PARTITION BY yearmon, name) = 1 THEN 0.0
         ELSE 2.0 * (rank() OVER (PARTITION BY yearmon, name ORDER BY value)
                     + (count(*) OVER (PARTITION BY yearmon, name, value) - 1) / 2.0 - 1)
              / (count(*) OVER (PARTITION BY yearmon, name) - 1) - 1 END AS scaled
  FROM long WHERE value IS NOT NULL
), wide AS (
  SELECT stock, yearmon, {", ".join(f"max(scaled) FILTER (WHERE name = '{c}') AS {c}" for c in ch.CHARACTERISTICS)}
  FROM ranked GROUP BY stock, yearmon
)
SELECT j.stock, j.yearmon, {", ".join(f"coalesce(w.{c}, 0.0) AS {c}" for c in ch.CHARACTERISTICS)}, j.section, m.ret AS next_ret
FROM joined j LEFT JOIN wide w ON w.stock = j.stock AND w.yearmon = j.yearmon
LEFT JOIN mret m ON m.stock = j.stock AND {_index("m.yearmon")} = {_index("j.yearmon")} + 1
"""
)
