"""Return-based stock characteristics from the one-row-per-day trade table.

Inputs are de-duplicated days (one row per stock and day), so a stock's
series is bounded by the trading calendar and windows partitioned by stock
stay small however many files repeat a stock. Monthly characteristics are
aggregates keyed by (stock, yearmon); rolling ones are range windows over the
month index, so t - k always means k calendar months back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import ln_positive, month_index, yearmon_from_index, yearmon_of

# Zero-trading-days adjustment: the turnover term is scaled by this constant
# and the count is standardised to a month of 21 trading days.
ZEROTRADE_TURNOVER_SCALE = 480000.0
TRADING_DAYS_PER_MONTH = 21.0

BETA_MIN_DAYS = 120
BETA_MONTHS = 12


def daily_returns(days: DataFrame) -> DataFrame:
    """(stock, trade_date, price, prev_price, ret, amount, yearmon) over days with price > 0."""
    priced = days.where(F.col("price") > 0)
    w = Window.partitionBy("stock").orderBy("trade_date")
    prev = F.lag("price").over(w)
    return priced.select(
        "stock", "trade_date", "price",
        prev.alias("prev_price"),
        (F.col("price") / prev - 1).alias("ret"),
        "amount",
        yearmon_of(F.col("trade_date")).alias("yearmon"),
    )


def month_closes(days: DataFrame) -> DataFrame:
    """(stock, yearmon, close): the price on the stock's last day of the month with price > 0."""
    return days.where(F.col("price") > 0).groupBy("stock", "yearmon").agg(
        F.max_by("price", "trade_date").alias("close")
    )


def monthly_returns(days: DataFrame) -> DataFrame:
    """(stock, yearmon, ret) from this month's last close and the last close before it."""
    closes = month_closes(days)
    w = Window.partitionBy("stock").orderBy("yearmon")
    prev = F.lag("close").over(w)
    return closes.select("stock", "yearmon", (F.col("close") / prev - 1).alias("ret")).where(
        F.col("ret").isNotNull()
    )


def momentum_12_1(monthly: DataFrame) -> DataFrame:
    """Cumulative return over months t-11..t-1, for stocks with a return in each of them.

    A row at month m closes the eleven-month frame m-10..m, which is the
    frame of t = m + 1. The product is taken over the frame's (at most 11)
    values in month order.
    """
    mi = month_index(F.col("yearmon"))
    w = Window.partitionBy("stock").orderBy("mi").rangeBetween(-10, 0)
    framed = monthly.withColumn("mi", mi).select(
        "stock", "mi",
        F.count(F.lit(1)).over(w).alias("n"),
        F.collect_list(F.lit(1.0) + F.col("ret")).over(w).alias("growth"),
    )
    product = F.aggregate("growth", F.lit(1.0), lambda acc, g: acc * g)
    return framed.where(F.col("n") == 11).select(
        "stock",
        yearmon_from_index(F.col("mi") + 1).alias("yearmon"),
        (product - 1).alias("mom12m"),
    )


def momentum_1m(monthly: DataFrame) -> DataFrame:
    """Previous calendar month's return, reported at month t."""
    return monthly.select(
        "stock",
        yearmon_from_index(month_index(F.col("yearmon")) + 1).alias("yearmon"),
        F.col("ret").alias("mom1m"),
    )


def return_volatility(daily: DataFrame) -> DataFrame:
    """Sample deviation of daily returns per stock-month with at least two returns."""
    r = daily.where(F.col("ret").isNotNull()).groupBy("stock", "yearmon").agg(
        F.stddev_samp("ret").alias("retvol"), F.count(F.lit(1)).alias("n_days")
    )
    return r.where(F.col("n_days") >= 2)


def max_daily_return(daily: DataFrame) -> DataFrame:
    """Largest daily return per stock-month."""
    return daily.where(F.col("ret").isNotNull()).groupBy("stock", "yearmon").agg(F.max("ret").alias("maxret"))


def amihud_illiquidity(daily: DataFrame) -> DataFrame:
    """Mean of |return| / money traded over the month's days with money traded > 0."""
    d = daily.where(F.col("ret").isNotNull() & (F.col("amount") > 0))
    return d.groupBy("stock", "yearmon").agg(
        F.avg(F.abs("ret") / F.col("amount")).alias("ill"), F.count(F.lit(1)).alias("n_days")
    )


def market_daily_return(daily: DataFrame) -> DataFrame:
    """Equal-weighted mean return across stocks per trading day."""
    return daily.where(F.col("ret").isNotNull()).groupBy("trade_date").agg(
        F.avg("ret").alias("mkt_ret"), F.count(F.lit(1)).alias("n_stocks")
    )


def size_factor(days: DataFrame, shares_in_effect: DataFrame) -> DataFrame:
    """ln(month-end close x shares in effect), where both exist and shares > 0."""
    v = month_closes(days).join(shares_in_effect.select("stock", "yearmon", "shares"), ["stock", "yearmon"])
    v = v.where(F.col("shares") > 0)
    mv = F.col("close") * F.col("shares")
    return v.select("stock", "yearmon", mv.alias("market_value"), ln_positive(mv).alias("size"))


def zerotrade_turnover_adjusted(days: DataFrame, shares_in_effect: DataFrame) -> DataFrame:
    """Zero-volume days plus a turnover-based tie-breaker, scaled to 21 trading days."""
    m = days.groupBy("stock", "yearmon").agg(
        F.count_if(F.col("volume") == 0).alias("z"),
        F.count(F.lit(1)).alias("n"),
        F.sum("volume").alias("volume"),
    )
    m = m.join(shares_in_effect.select("stock", "yearmon", "shares"), ["stock", "yearmon"])
    turnover = F.when(F.col("shares") != 0, F.col("volume") / F.col("shares"))
    m = m.withColumn("turnover", turnover).where((F.col("n") > 0) & (F.col("turnover") > 0))
    return m.select("stock", "yearmon", zero_trading_days(F.col("z"), F.col("n"), F.col("turnover")).alias("zerotrade"))


def zero_trading_days(zero_days: Column, n_days: Column, turnover: Column) -> Column:
    """Days without volume, ties broken by low turnover, for a month of 21 trading days."""
    tie_breaker = (F.lit(1.0) / turnover) / F.lit(ZEROTRADE_TURNOVER_SCALE)
    return (zero_days + tie_breaker) * F.lit(TRADING_DAYS_PER_MONTH) / n_days


def beta_idiovol(daily: DataFrame, market: DataFrame) -> DataFrame:
    """Market beta and idiosyncratic volatility from the stock's days in months t-11..t.

    Each stock-month is reduced to the sufficient statistics of a simple
    regression (count, sums, sums of squares and cross products, and the
    range of the market return). These count towards their own month and the
    eleven after it, so months without trading get a row too when the year
    before them has enough days. Slope and residual variance follow in closed
    form. Nothing larger than a stock-month row crosses the shuffle, and the
    per-day market table (one row per trading day) is broadcast.
    """
    x, y = F.col("mkt_ret"), F.col("ret")
    d = daily.where(y.isNotNull()).select("stock", "trade_date", "yearmon", "ret").join(
        F.broadcast(market.select("trade_date", "mkt_ret")), "trade_date"
    )
    m = d.groupBy("stock", "yearmon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"),
        F.min(x).alias("xmin"), F.max(x).alias("xmax"),
    ).withColumn("mi", month_index(F.col("yearmon")))
    reached = F.explode(F.sequence(F.col("mi"), F.col("mi") + (BETA_MONTHS - 1)))
    roll = m.withColumn("t", reached).groupBy("stock", yearmon_from_index(F.col("t")).alias("yearmon")).agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy")],
        F.min("xmin").alias("xmin"),
        F.max("xmax").alias("xmax"),
    )
    beta, idiovol = market_fit()
    return roll.select("stock", "yearmon", beta.alias("beta"), idiovol.alias("idiovol"), F.col("n").cast("bigint").alias("n_days")).where(
        F.col("beta").isNotNull()
    )


def market_fit() -> tuple[Column, Column]:
    """Slope and residual deviation from the sums n, sx, sy, sxx, sxy, syy and the range xmin to xmax.

    Both are NULL below ``BETA_MIN_DAYS`` days or with a constant market return.
    """
    n = F.col("n").cast("double")
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / n
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / n
    beta = sxy_c / sxx_c
    ssr = F.greatest(syy_c - beta * sxy_c, F.lit(0.0))
    ok = (F.col("n") >= BETA_MIN_DAYS) & (F.col("xmin") < F.col("xmax"))
    return F.when(ok, beta), F.when(ok, F.sqrt(ssr / (n - 2)))


def rolling_turnover(days_with_shares: DataFrame, n_days: int = 20) -> DataFrame:
    """Mean daily turnover over each stock's last ``n_days`` rows (defined turnovers only)."""
    daily_turn = F.when(F.col("shares") != 0, F.col("volume") / F.col("shares"))
    w = Window.partitionBy("stock").orderBy("trade_date").rowsBetween(-(n_days - 1), 0)
    t = days_with_shares.withColumn("daily_turn", daily_turn)
    return t.select(
        "stock", "trade_date",
        F.avg("daily_turn").over(w).alias("turn20"),
        F.count("daily_turn").over(w).alias("n_used"),
    )


def turnover_volatility(days_with_shares: DataFrame) -> DataFrame:
    """Sample deviation of daily turnover (volume / shares as of the day) per stock-month.

    Days without a defined turnover are left out; months need two defined days.
    """
    t = days_with_shares.select(
        "stock", yearmon_of(F.col("trade_date")).alias("yearmon"),
        F.when(F.col("shares") != 0, F.col("volume") / F.col("shares")).alias("daily_turn"),
    ).where(F.col("daily_turn").isNotNull())
    g = t.groupBy("stock", "yearmon").agg(
        F.stddev_samp("daily_turn").alias("turnvol"), F.count(F.lit(1)).alias("n_days")
    )
    return g.where(F.col("n_days") >= 2)


def illiquidity_rank(amihud: DataFrame) -> DataFrame:
    """Each stock's percentile (0 = most liquid, 1 = least) of Amihud illiquidity within its month."""
    w = Window.partitionBy("yearmon").orderBy("ill")
    return amihud.select("stock", "yearmon", "ill", F.percent_rank().over(w).alias("ill_pct"))
