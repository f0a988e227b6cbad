"""Queries over the factor panel's cross-sections: statistics, ranks, portfolios, regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.operators import cross_section as xs
from liquidus.operators import industry, model, regression
from liquidus.plans.inputs import DayInputs, Inputs
from liquidus.plans.sql_blocks import LATEST, PANEL, with_blocks


def long_factors_frame(panel: DataFrame) -> DataFrame:
    """The panel in long form: one (stock, yearmon, factor, value) row per non-null value."""
    return xs.long_factors(panel)


def factor_cross_section_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and factor: count, mean, deviation, minimum and maximum across stocks."""
    return xs.cross_section_stats(Inputs(spark, base_dir).factor_panel)


def factor_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: Pearson correlation of each pair of factors across stocks."""
    return xs.pairwise_correlations(Inputs(spark, base_dir).factor_panel)


def rank_scaled_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each factor mapped to [-1, 1] by its cross-sectional average rank."""
    return xs.rank_scaled(Inputs(spark, base_dir).factor_panel)


def winsorized_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each factor clipped to its 1st and 99th cross-sectional percentiles."""
    return xs.winsorized(Inputs(spark, base_dir).factor_panel)


def factor_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate cross-sectional percentiles of each factor per month."""
    return xs.approx_quantiles(Inputs(spark, base_dir).factor_panel)


def liquidity_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten stocks with the highest dolvol in each month."""
    return xs.top_k(Inputs(spark, base_dir).factor_panel, "dolvol", 10)


def distinct_stocks_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct stocks traded per month (HyperLogLog++, 1% error)."""
    t = Inputs(spark, base_dir).trades
    return t.groupBy("yearmon").agg(F.approx_count_distinct("stock", rsd=0.01).alias("n_stocks_approx"))


def factor_rank_ic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and factor: rank correlation with next month's return (n = 0 months included)."""
    return xs.rank_ic(DayInputs(spark, base_dir).panel_next)


def quintile_portfolio_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-weighted next-month return of factor quintile portfolios."""
    return xs.quintile_returns(DayInputs(spark, base_dir).panel_next)


def long_short_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean top-minus-bottom quintile spread per factor, with its t-statistic."""
    return xs.long_short(xs.quintile_returns(DayInputs(spark, base_dir).panel_next))


def fama_macbeth_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly regressions of next-month returns on the five factors, averaged over months."""
    moments = regression.monthly_moments(DayInputs(spark, base_dir).panel_next)
    return regression.fama_macbeth(regression.monthly_coefficients(moments))


def return_model_from_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of next-month returns from rank-scaled factors and industry dummies.

    Trained on the earlier months, with the later months held out; every
    row carries its split, the realised next return and the prediction.
    """
    inp = DayInputs(spark, base_dir)
    ranked = xs.rank_scaled(inp.factor_panel)
    dummies = industry.dummies(inp.panel_industry)
    return model.fit_and_predict(model.model_frame(ranked, dummies, inp.panel_next))


# ----------------------------------------------------------------------------
# Reference statements (DuckDB) restating each query from the raw tables.

_LONG = """
long AS (
  SELECT stock, yearmon, 'dolvol' AS factor, dolvol AS value FROM factor_panel WHERE dolvol IS NOT NULL
  UNION ALL SELECT stock, yearmon, 'turn', turn FROM factor_panel WHERE turn IS NOT NULL
  UNION ALL SELECT stock, yearmon, 'zero', CAST(zero AS DOUBLE) FROM factor_panel WHERE zero IS NOT NULL
  UNION ALL SELECT stock, yearmon, 'std_dolvol', std_dolvol FROM factor_panel WHERE std_dolvol IS NOT NULL
  UNION ALL SELECT stock, yearmon, 'std_turn', std_turn FROM factor_panel WHERE std_turn IS NOT NULL
)"""

FACTOR_CROSS_SECTION_STATS_SQL = with_blocks(*PANEL, _LONG) + """
SELECT yearmon, factor, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  max(value) AS max
FROM long GROUP BY yearmon, factor
"""

FACTOR_CORRELATIONS_SQL = with_blocks(*PANEL, _LONG) + """
, names AS (
  SELECT * FROM (VALUES ('dolvol', 'turn'), ('dolvol', 'zero'), ('dolvol', 'std_dolvol'),
    ('dolvol', 'std_turn'), ('turn', 'zero'), ('turn', 'std_dolvol'), ('turn', 'std_turn'),
    ('zero', 'std_dolvol'), ('zero', 'std_turn'), ('std_dolvol', 'std_turn')) v(factor_a, factor_b)
),
pairs AS (
  SELECT a.yearmon, a.factor AS factor_a, b.factor AS factor_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.stock = b.stock AND a.yearmon = b.yearmon
)
SELECT m.yearmon, n.factor_a, n.factor_b, count(p.x) AS n,
  CASE WHEN count(p.x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM (SELECT DISTINCT yearmon FROM factor_panel) m CROSS JOIN names n
LEFT JOIN pairs p ON p.yearmon = m.yearmon AND p.factor_a = n.factor_a AND p.factor_b = n.factor_b
GROUP BY m.yearmon, n.factor_a, n.factor_b
"""

RANK_SCALED_FACTORS_SQL = with_blocks(*PANEL, _LONG) + """
, ranked AS (
  SELECT stock, yearmon, factor,
    CASE WHEN count(*) OVER (PARTITION BY yearmon, factor) = 1 THEN 0.0
         ELSE 2.0 * (rank() OVER (PARTITION BY yearmon, factor ORDER BY value)
                     + (count(*) OVER (PARTITION BY yearmon, factor, value) - 1) / 2.0 - 1)
              / (count(*) OVER (PARTITION BY yearmon, factor) - 1) - 1 END AS scaled
  FROM long
)
SELECT p.stock, p.yearmon,
  max(r.scaled) FILTER (WHERE r.factor = 'dolvol') AS dolvol_rank,
  max(r.scaled) FILTER (WHERE r.factor = 'turn') AS turn_rank,
  max(r.scaled) FILTER (WHERE r.factor = 'zero') AS zero_rank,
  max(r.scaled) FILTER (WHERE r.factor = 'std_dolvol') AS std_dolvol_rank,
  max(r.scaled) FILTER (WHERE r.factor = 'std_turn') AS std_turn_rank
FROM factor_panel p LEFT JOIN ranked r ON r.stock = p.stock AND r.yearmon = p.yearmon
GROUP BY p.stock, p.yearmon
"""

WINSORIZED_FACTORS_SQL = with_blocks(*PANEL, _LONG) + """
, pos AS (
  SELECT *, row_number() OVER (PARTITION BY yearmon, factor ORDER BY value) AS i,
    count(*) OVER (PARTITION BY yearmon, factor) AS n
  FROM long
),
bounds AS (
  SELECT yearmon, factor,
    max(value) FILTER (WHERE i = ceil(0.01 * n)) AS lo,
    max(value) FILTER (WHERE i = ceil(0.99 * n)) AS hi
  FROM pos GROUP BY yearmon, factor
),
clipped AS (
  SELECT l.stock, l.yearmon, l.factor, least(greatest(l.value, b.lo), b.hi) AS v
  FROM long l JOIN bounds b ON b.yearmon = l.yearmon AND b.factor = l.factor
)
SELECT p.stock, p.yearmon,
  max(c.v) FILTER (WHERE c.factor = 'dolvol') AS dolvol,
  max(c.v) FILTER (WHERE c.factor = 'turn') AS turn,
  max(c.v) FILTER (WHERE c.factor = 'zero') AS zero,
  max(c.v) FILTER (WHERE c.factor = 'std_dolvol') AS std_dolvol,
  max(c.v) FILTER (WHERE c.factor = 'std_turn') AS std_turn
FROM factor_panel p LEFT JOIN clipped c ON c.stock = p.stock AND c.yearmon = p.yearmon
GROUP BY p.stock, p.yearmon
"""

LIQUIDITY_TOP_K_SQL = with_blocks(*PANEL) + """
SELECT yearmon, CAST(rank AS INTEGER) AS rank, stock, dolvol FROM (
  SELECT yearmon, row_number() OVER (PARTITION BY yearmon ORDER BY dolvol DESC, stock ASC) AS rank, stock, dolvol
  FROM factor_panel WHERE dolvol IS NOT NULL
) WHERE rank <= 10
"""

_NEXT = """
priced AS (SELECT * FROM latest WHERE price > 0),
closes AS (
  SELECT stock, yearmon, price AS close, (yearmon // 100) * 12 + yearmon % 100 - 1 AS mi FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, yearmon ORDER BY trade_date DESC) AS rn FROM priced
  ) WHERE rn = 1
),
mrets AS (
  SELECT c.stock, c.mi, c.close / p.close - 1 AS ret
  FROM closes c JOIN closes p ON p.stock = c.stock
   AND p.mi = (SELECT max(x.mi) FROM closes x WHERE x.stock = c.stock AND x.mi < c.mi)
),
paired AS (
  SELECT l.stock, l.yearmon, l.factor, l.value, m.ret AS next_ret
  FROM long l JOIN mrets m ON m.stock = l.stock AND m.mi = (l.yearmon // 100) * 12 + l.yearmon % 100
)"""

_NEXT_BLOCKS = (*PANEL, LATEST, _LONG, _NEXT)

FACTOR_RANK_IC_SQL = with_blocks(*_NEXT_BLOCKS) + """
, ranked AS (
  SELECT yearmon, factor, value, next_ret,
    rank() OVER (PARTITION BY yearmon, factor ORDER BY value)
      + (count(*) OVER (PARTITION BY yearmon, factor, value) - 1) / 2.0 AS rv,
    rank() OVER (PARTITION BY yearmon, factor ORDER BY next_ret)
      + (count(*) OVER (PARTITION BY yearmon, factor, next_ret) - 1) / 2.0 AS rr
  FROM paired
),
ic AS (
  SELECT yearmon, factor, count(*) AS n,
    CASE WHEN count(*) >= 3 AND min(value) < max(value) AND min(next_ret) < max(next_ret) THEN corr(rv, rr) END AS ic
  FROM ranked GROUP BY yearmon, factor
),
grid AS (
  SELECT DISTINCT p.yearmon, f.factor FROM factor_panel p
  CROSS JOIN (VALUES ('dolvol'), ('turn'), ('zero'), ('std_dolvol'), ('std_turn')) f(factor)
)
SELECT g.yearmon, g.factor, coalesce(i.n, 0) AS n, i.ic
FROM grid g LEFT JOIN ic i ON i.yearmon = g.yearmon AND i.factor = g.factor
"""

QUINTILE_PORTFOLIO_RETURNS_SQL = with_blocks(*_NEXT_BLOCKS) + """
, pos AS (
  SELECT yearmon, factor, next_ret,
    row_number() OVER (PARTITION BY yearmon, factor ORDER BY value, stock) AS i,
    count(*) OVER (PARTITION BY yearmon, factor) AS n
  FROM paired
)
SELECT yearmon, factor, CAST(floor(5 * (i - 1) / n) + 1 AS INTEGER) AS quintile, count(*) AS n_stocks,
  avg(next_ret) AS mean_ret
FROM pos WHERE n >= 5 GROUP BY 1, 2, 3
"""

LONG_SHORT_SUMMARY_SQL = QUINTILE_PORTFOLIO_RETURNS_SQL.replace(
    "SELECT yearmon, factor, CAST(floor(5 * (i - 1) / n) + 1 AS INTEGER) AS quintile, count(*) AS n_stocks,",
    ", q AS (SELECT yearmon, factor, CAST(floor(5 * (i - 1) / n) + 1 AS INTEGER) AS quintile, count(*) AS n_stocks,",
).replace(
    "FROM pos WHERE n >= 5 GROUP BY 1, 2, 3\n",
    """FROM pos WHERE n >= 5 GROUP BY 1, 2, 3),
spreads AS (
  SELECT a.factor, a.yearmon, a.mean_ret - b.mean_ret AS spread
  FROM q a JOIN q b ON a.factor = b.factor AND a.yearmon = b.yearmon AND a.quintile = 5 AND b.quintile = 1
)
SELECT factor, count(*) AS n_months, avg(spread) AS mean_spread,
  CASE WHEN count(*) >= 2 AND stddev_samp(spread) > 0 THEN avg(spread) / (stddev_samp(spread) / sqrt(count(*))) END
    AS t_stat
FROM spreads GROUP BY factor
""",
)
