"""Queries over returns: daily and monthly returns, momentum, volatility, size, beta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liquidus.operators import returns, shares
from liquidus.plans.inputs import DayInputs, Inputs
from liquidus.plans.sql_blocks import BASE, LATEST, PANEL, with_blocks


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily simple return from unadjusted closes, per stock and day with price > 0."""
    return Inputs(spark, base_dir).daily_returns.select("stock", "trade_date", "price", "prev_price", "ret")


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly return from the last close of the month and the last close before it."""
    return Inputs(spark, base_dir).monthly_returns


def momentum_12_1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative return over months t-11..t-1."""
    return returns.momentum_12_1(Inputs(spark, base_dir).monthly_returns)


def momentum_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous month's return (short-term reversal)."""
    return returns.momentum_1m(Inputs(spark, base_dir).monthly_returns)


def return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of daily returns within the month."""
    return returns.return_volatility(Inputs(spark, base_dir).daily_returns)


def max_daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest daily return within the month."""
    return returns.max_daily_return(Inputs(spark, base_dir).daily_returns)


def amihud_illiquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute daily return per yuan traded within the month."""
    return returns.amihud_illiquidity(Inputs(spark, base_dir).daily_returns)


def market_daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-weighted market return per trading day."""
    return Inputs(spark, base_dir).market_daily


def size_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log market value of A shares at the month's last close."""
    inp = DayInputs(spark, base_dir)
    return returns.size_factor(inp.latest_days, inp.shares_in_effect)


def zerotrade_turnover_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover-adjusted zero-volume day count, standardised to 21 trading days."""
    inp = DayInputs(spark, base_dir)
    return returns.zerotrade_turnover_adjusted(inp.latest_days, inp.shares_in_effect)


def beta_idiovol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market beta and idiosyncratic volatility from twelve months of daily returns."""
    inp = Inputs(spark, base_dir)
    return returns.beta_idiovol(inp.daily_returns, inp.market_daily)


def rolling_turnover_20d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily turnover over each stock's last 20 trading days, shares as of each day."""
    inp = Inputs(spark, base_dir)
    return returns.rolling_turnover(shares.daily_shares_as_of(inp.latest_days, inp.changes), 20)


def turnover_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of daily turnover within the month, shares as of each day."""
    inp = Inputs(spark, base_dir)
    return returns.turnover_volatility(shares.daily_shares_as_of(inp.latest_days, inp.changes))


def illiquidity_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cross-sectional percentile of Amihud illiquidity."""
    return returns.illiquidity_rank(returns.amihud_illiquidity(Inputs(spark, base_dir).daily_returns))


# ----------------------------------------------------------------------------
# Reference statements (DuckDB) restating each query from the raw tables.

_RET = """
priced AS (SELECT * FROM latest WHERE price > 0),
daily AS (
  SELECT p.stock, p.trade_date, p.price, p.amount,
    CAST(year(p.trade_date) * 100 + month(p.trade_date) AS INTEGER) AS yearmon,
    (SELECT q.price FROM priced q WHERE q.stock = p.stock AND q.trade_date < p.trade_date
     ORDER BY q.trade_date DESC LIMIT 1) AS prev_price
  FROM priced p
),
rets AS (SELECT *, price / prev_price - 1 AS ret FROM daily),
closes AS (
  SELECT stock, yearmon, price AS close, (yearmon // 100) * 12 + yearmon % 100 - 1 AS mi FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, yearmon ORDER BY trade_date DESC) AS rn FROM priced
  ) WHERE rn = 1
),
mrets AS (
  SELECT c.stock, c.yearmon, c.mi, c.close / p.close - 1 AS ret
  FROM closes c JOIN closes p ON p.stock = c.stock
   AND p.mi = (SELECT max(x.mi) FROM closes x WHERE x.stock = c.stock AND x.mi < c.mi)
)"""

_RET_BLOCKS = (*BASE, LATEST, _RET)

DAILY_RETURNS_SQL = with_blocks(*_RET_BLOCKS) + "SELECT stock, trade_date, price, prev_price, ret FROM rets"

MONTHLY_RETURNS_SQL = with_blocks(*_RET_BLOCKS) + "SELECT stock, yearmon, ret FROM mrets"

MOMENTUM_12_1_SQL = with_blocks(*_RET_BLOCKS) + """
, targets AS (SELECT DISTINCT stock, mi + 1 AS t FROM mrets)
SELECT g.stock, CAST((g.t // 12) * 100 + g.t % 12 + 1 AS INTEGER) AS yearmon, product(1 + m.ret) - 1 AS mom12m
FROM targets g JOIN mrets m ON m.stock = g.stock AND m.mi BETWEEN g.t - 11 AND g.t - 1
GROUP BY g.stock, g.t HAVING count(*) = 11
"""

MOMENTUM_1M_SQL = with_blocks(*_RET_BLOCKS) + """
SELECT stock, CAST(((mi + 1) // 12) * 100 + (mi + 1) % 12 + 1 AS INTEGER) AS yearmon, ret AS mom1m FROM mrets
"""

RETURN_VOLATILITY_SQL = with_blocks(*_RET_BLOCKS) + """
SELECT stock, yearmon, stddev_samp(ret) AS retvol, count(*) AS n_days
FROM rets WHERE ret IS NOT NULL GROUP BY stock, yearmon HAVING count(*) >= 2
"""

MAX_DAILY_RETURN_SQL = with_blocks(*_RET_BLOCKS) + """
SELECT stock, yearmon, max(ret) AS maxret FROM rets WHERE ret IS NOT NULL GROUP BY stock, yearmon
"""

AMIHUD_ILLIQUIDITY_SQL = with_blocks(*_RET_BLOCKS) + """
SELECT stock, yearmon, avg(abs(ret) / amount) AS ill, count(*) AS n_days
FROM rets WHERE ret IS NOT NULL AND amount > 0 GROUP BY stock, yearmon
"""

MARKET_DAILY_RETURN_SQL = with_blocks(*_RET_BLOCKS) + """
SELECT trade_date, avg(ret) AS mkt_ret, count(*) AS n_stocks FROM rets WHERE ret IS NOT NULL GROUP BY trade_date
"""

SIZE_FACTOR_SQL = with_blocks(*PANEL[:7], LATEST, _RET) + """
SELECT c.stock, c.yearmon, c.close * e.shares AS market_value, ln(c.close * e.shares) AS size
FROM closes c JOIN shares_eff e ON e.stock = c.stock AND e.yearmon = c.yearmon
WHERE e.shares > 0
"""

ZEROTRADE_TURNOVER_ADJUSTED_SQL = with_blocks(*PANEL[:7], LATEST) + """
, m AS (
  SELECT stock, yearmon, count(*) FILTER (WHERE volume = 0) AS z, count(*) AS n, sum(volume) AS volume
  FROM latest GROUP BY stock, yearmon
),
t AS (
  SELECT m.*, CASE WHEN e.shares <> 0 THEN m.volume / e.shares END AS turnover
  FROM m JOIN shares_eff e ON e.stock = m.stock AND e.yearmon = m.yearmon
)
SELECT stock, yearmon, (z + (1.0 / turnover) / 480000.0) * 21.0 / n AS zerotrade
FROM t WHERE n > 0 AND turnover > 0
"""

BETA_IDIOVOL_SQL = with_blocks(*_RET_BLOCKS) + """
, mkt AS (SELECT trade_date, avg(ret) AS mkt_ret FROM rets WHERE ret IS NOT NULL GROUP BY trade_date),
d AS (
  SELECT r.stock, (r.yearmon // 100) * 12 + r.yearmon % 100 - 1 AS mi, r.ret AS y, m.mkt_ret AS x
  FROM rets r JOIN mkt m ON m.trade_date = r.trade_date WHERE r.ret IS NOT NULL
),
months AS (SELECT DISTINCT stock, mi + k AS mi FROM d, range(12) r(k)),
w AS (
  SELECT t.stock, t.mi, count(*) AS n, regr_slope(d.y, d.x) AS beta, regr_intercept(d.y, d.x) AS alpha,
    min(d.x) AS xmin, max(d.x) AS xmax
  FROM months t JOIN d ON d.stock = t.stock AND d.mi BETWEEN t.mi - 11 AND t.mi
  GROUP BY t.stock, t.mi
),
res AS (
  SELECT w.stock, w.mi, w.n, w.beta, sum((d.y - w.alpha - w.beta * d.x) ^ 2) AS ssr
  FROM w JOIN d ON d.stock = w.stock AND d.mi BETWEEN w.mi - 11 AND w.mi
  WHERE w.n >= 120 AND w.xmin < w.xmax
  GROUP BY w.stock, w.mi, w.n, w.beta
)
SELECT stock, CAST((mi // 12) * 100 + mi % 12 + 1 AS INTEGER) AS yearmon, beta, sqrt(ssr / (n - 2)) AS idiovol,
  n AS n_days
FROM res
"""

ROLLING_TURNOVER_20D_SQL = with_blocks(*BASE, LATEST) + """
, with_shares AS (
  SELECT d.stock, d.trade_date, d.volume, (
    SELECT c.shares FROM changes c
    WHERE c.stock = d.stock AND c.shares IS NOT NULL AND c.change_date <= d.trade_date
    ORDER BY c.change_date DESC, c.path DESC, c.row_no DESC LIMIT 1) AS shares
  FROM latest d
),
turns AS (SELECT *, CASE WHEN shares <> 0 THEN volume / shares END AS t FROM with_shares)
SELECT stock, trade_date,
  avg(t) OVER (PARTITION BY stock ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS turn20,
  count(t) OVER (PARTITION BY stock ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n_used
FROM turns
"""

TURNOVER_VOLATILITY_SQL = with_blocks(*BASE, LATEST) + """
, with_shares AS (
  SELECT d.stock, d.trade_date, d.volume, (
    SELECT c.shares FROM changes c
    WHERE c.stock = d.stock AND c.shares IS NOT NULL AND c.change_date <= d.trade_date
    ORDER BY c.change_date DESC, c.path DESC, c.row_no DESC LIMIT 1) AS shares
  FROM latest d
),
turns AS (
  SELECT stock, CAST(year(trade_date) * 100 + month(trade_date) AS INTEGER) AS yearmon, volume / shares AS t
  FROM with_shares WHERE shares IS NOT NULL AND shares <> 0
)
SELECT stock, yearmon, stddev_samp(t) AS turnvol, count(*) AS n_days FROM turns
GROUP BY stock, yearmon HAVING count(*) >= 2
"""

ILLIQUIDITY_RANK_SQL = with_blocks(*_RET_BLOCKS) + """
, ill AS (
  SELECT stock, yearmon, avg(abs(ret) / amount) AS ill
  FROM rets WHERE ret IS NOT NULL AND amount > 0 GROUP BY stock, yearmon
)
SELECT stock, yearmon, ill, percent_rank() OVER (PARTITION BY yearmon ORDER BY ill) AS ill_pct FROM ill
"""
