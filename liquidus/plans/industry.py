"""Queries that classify panel rows by industry and compare factors within industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liquidus.operators import industry
from liquidus.plans.inputs import Inputs
from liquidus.plans.sql_blocks import PANEL, with_blocks


def industry_dummies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industry code, section and one indicator per section for every factor panel row."""
    return industry.dummies(Inputs(spark, base_dir).panel_industry)


def industry_neutral_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors minus their mean within the same month and industry section."""
    return industry.industry_neutral(Inputs(spark, base_dir).panel_sections)


def industry_liquidity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average liquidity factors per industry section and month."""
    return industry.industry_summary(Inputs(spark, base_dir).panel_sections)


# ----------------------------------------------------------------------------
# Reference statements (DuckDB) restating each query from the raw tables.

_LINKS = """
links AS (
  SELECT l.stkcd AS stock, l.effective, upper(trim(l.indcd)) AS indcd
  FROM stock_industry l WHERE upper(trim(l.indcd)) IN (SELECT indcd FROM industry_classes)
),
in_effect AS (
  SELECT p.stock, p.yearmon, (
    SELECT l.indcd FROM links l
    WHERE l.stock = p.stock AND l.effective <= last_day(make_date(p.yearmon // 100, p.yearmon % 100, 1))
    ORDER BY l.effective DESC, l.indcd DESC LIMIT 1) AS indcd
  FROM factor_panel p
),
panel_class AS (
  SELECT e.stock, e.yearmon, e.indcd, c.section FROM in_effect e LEFT JOIN industry_classes c ON c.indcd = e.indcd
)"""

INDUSTRY_DUMMIES_SQL = with_blocks(*PANEL, _LINKS) + "SELECT stock, yearmon, indcd, section, " + ", ".join(
    f"CAST(coalesce(section = '{s}', false) AS INTEGER) AS ind_{s.lower()}" for s in industry.SECTIONS
) + " FROM panel_class"

INDUSTRY_NEUTRAL_FACTORS_SQL = with_blocks(*PANEL, _LINKS) + """
, p AS (
  SELECT f.*, c.section FROM factor_panel f JOIN panel_class c ON c.stock = f.stock AND c.yearmon = f.yearmon
  WHERE c.section IS NOT NULL
)
SELECT stock, yearmon, section,
  dolvol - avg(dolvol) OVER (PARTITION BY yearmon, section) AS dolvol_neutral,
  turn - avg(turn) OVER (PARTITION BY yearmon, section) AS turn_neutral,
  zero - avg(zero) OVER (PARTITION BY yearmon, section) AS zero_neutral,
  std_dolvol - avg(std_dolvol) OVER (PARTITION BY yearmon, section) AS std_dolvol_neutral,
  std_turn - avg(std_turn) OVER (PARTITION BY yearmon, section) AS std_turn_neutral
FROM p
"""

INDUSTRY_LIQUIDITY_SUMMARY_SQL = with_blocks(*PANEL, _LINKS) + """
SELECT f.yearmon, c.section, count(*) AS n_stocks, avg(f.dolvol) AS mean_dolvol, avg(f.turn) AS mean_turn,
  avg(f.zero) AS mean_zero, count(f.turn) AS n_turn
FROM factor_panel f JOIN panel_class c ON c.stock = f.stock AND c.yearmon = f.yearmon
GROUP BY f.yearmon, c.section
"""
