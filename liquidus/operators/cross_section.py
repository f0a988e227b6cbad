"""Cross-sectional statistics of the factor panel, month by month.

Every operator groups or windows by month (and factor), so a task holds at
most one month's cross-section of stocks: bounded by the number of listed
stocks, not by the length of history. Ranks, positions and percentiles are
computed with window functions sharing one partitioning per plan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_index
from liquidus.session import brought_together

FACTORS = ("dolvol", "turn", "zero", "std_dolvol", "std_turn")
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10000


def long_factors(panel: DataFrame, factors: tuple[str, ...] = FACTORS) -> DataFrame:
    """(stock, yearmon, factor, value) with one row per non-null factor value."""
    wide = panel.select("stock", "yearmon", *[F.col(f).cast("double").alias(f) for f in factors])
    long = wide.unpivot(["stock", "yearmon"], list(factors), "factor", "value")
    return long.where(F.col("value").isNotNull())


def cross_section_stats(panel: DataFrame) -> DataFrame:
    """Per (yearmon, factor): count, mean, sample deviation, minimum and maximum."""
    return long_factors(panel).groupBy("yearmon", "factor").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def factor_pairs(factors: tuple[str, ...] = FACTORS) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(factors) for b in factors[i + 1:]]


def pairwise_correlations(panel: DataFrame) -> DataFrame:
    """Per month and factor pair: rows with both values and their Pearson correlation.

    Every month has all pairs; the correlation is NULL when fewer than three
    rows hold both values or either side is constant.
    """
    pairs = F.array(*[
        F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                 F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for a, b in factor_pairs()
    ])
    p = panel.select("yearmon", F.explode(pairs).alias("p")).select("yearmon", "p.*")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    p = p.select("yearmon", "factor_a", "factor_b", F.when(both, F.col("a")).alias("a"), F.when(both, F.col("b")).alias("b"))
    g = p.groupBy("yearmon", "factor_a", "factor_b").agg(
        F.count("a").alias("n"),
        *_pearson_parts("a", "b"),
    )
    return g.select("yearmon", "factor_a", "factor_b", "n", _pearson("a", "b").alias("corr"))


def _pearson_parts(a: str, b: str) -> list:
    """Aggregates for a guarded Pearson correlation of columns a and b.

    Covariance and variances use Spark's streaming (Welford) updates; the
    ranges detect constant sides exactly, where the correlation is undefined.
    """
    return [
        F.covar_samp(a, b).alias(f"_cov_{a}{b}"),
        F.var_samp(a).alias(f"_var_{a}"), F.var_samp(b).alias(f"_var_{b}"),
        F.min(a).alias(f"_min_{a}"), F.max(a).alias(f"_max_{a}"),
        F.min(b).alias(f"_min_{b}"), F.max(b).alias(f"_max_{b}"),
    ]


def _pearson(a: str, b: str, min_n: int = 3):
    """Correlation from :func:`_pearson_parts`; NULL below ``min_n`` rows or with a constant side."""
    defined = (
        (F.col("n") >= min_n)
        & (F.col(f"_min_{a}") < F.col(f"_max_{a}"))
        & (F.col(f"_min_{b}") < F.col(f"_max_{b}"))
    )
    return F.when(defined, F.col(f"_cov_{a}{b}") / F.sqrt(F.col(f"_var_{a}") * F.col(f"_var_{b}")))


def _average_rank(value: str, part: list[str]):
    """Average rank (ties share the mean of their positions) among non-null values, and their number.

    All three counts read one sort order: the rank is a tie's first position
    and the running count, which includes ties, its last.
    """
    order = Window.partitionBy(*part).orderBy(F.col(value).asc_nulls_last())
    n = F.count(value).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first, last = F.rank().over(order), F.count(value).over(order)
    return F.when(F.col(value).isNotNull(), (first + last) / 2.0), n


def scaled_by_rank(panel: DataFrame, columns: tuple[str, ...], ids: tuple[str, ...] = ("stock", "yearmon")) -> DataFrame:
    """``ids`` and each column mapped to [-1, 1] by its average rank within the month (NULL stays NULL).

    The rows of a month are brought together once, if they are not yet, and sorted
    there by one column after the other. Each value gives way to its rank before the
    next sort, so rows grow no wider.
    """
    scaled = panel.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    for c in columns:
        r, n = _average_rank(c, ["yearmon"])
        scaled = scaled.withColumn(c, F.when(n == 1, r - 1).otherwise(2.0 * (r - 1) / (n - 1) - 1))
    return scaled


def rank_scaled(panel: DataFrame, factors: tuple[str, ...] = FACTORS) -> DataFrame:
    """The factors scaled by :func:`scaled_by_rank`, as ``<factor>_rank``."""
    return scaled_by_rank(brought_together(panel, "yearmon"), factors).select("stock", "yearmon", *[F.col(f).alias(f"{f}_rank") for f in factors])


def winsorized(panel: DataFrame, factors: tuple[str, ...] = FACTORS,
               lower: str = "0.01", upper: str = "0.99") -> DataFrame:
    """Clip each factor to the values at positions ceil(lower n) and ceil(upper n) of its month.

    The fractions are exact decimals, so ceil(0.99 n) is never pushed up by
    binary rounding.
    """
    part = Window.partitionBy("yearmon")
    lo_q, hi_q = F.lit(Decimal(lower)), F.lit(Decimal(upper))
    staged = panel
    for f in factors:
        order = Window.partitionBy("yearmon").orderBy(F.col(f).asc_nulls_last())
        staged = staged.withColumn(f"_pos_{f}", F.row_number().over(order)).withColumn(
            f"_n_{f}", F.count(f).over(part)
        )
    bounds = []
    for f in factors:
        pos, n = F.col(f"_pos_{f}"), F.col(f"_n_{f}")
        bounds += [
            F.max(F.when(pos == F.ceil(n * lo_q), F.col(f))).over(part).alias(f"_lo_{f}"),
            F.max(F.when(pos == F.ceil(n * hi_q), F.col(f))).over(part).alias(f"_hi_{f}"),
        ]
    staged = staged.select("stock", "yearmon", *factors, *bounds)
    return staged.select(
        "stock", "yearmon",
        *[
            F.when(F.col(f).isNotNull(),
                   F.least(F.greatest(F.col(f).cast("double"), F.col(f"_lo_{f}")), F.col(f"_hi_{f}")))
            .cast("double").alias(f)
            for f in factors
        ],
    )


def approx_quantiles(panel: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate cross-sectional percentiles per month and factor.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side; its rank error is at most n / accuracy.
    """
    g = long_factors(panel).groupBy("yearmon", "factor").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return g.select(
        "yearmon", "factor",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
    ).select("yearmon", "factor", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def top_k(panel: DataFrame, factor: str = "dolvol", k: int = 10) -> DataFrame:
    """The k stocks with the highest factor value per month (ties by stock code)."""
    w = Window.partitionBy("yearmon").orderBy(F.col(factor).desc(), F.col("stock").asc())
    ranked = panel.where(F.col(factor).isNotNull()).select(
        "yearmon", F.row_number().over(w).alias("rank"), "stock", factor
    )
    return ranked.where(F.col("rank") <= k)


def with_next_return(panel: DataFrame, monthly_ret: DataFrame) -> DataFrame:
    """Attach the same stock's return of calendar month t+1 as ``next_ret``."""
    nxt = monthly_ret.select(
        "stock", (month_index(F.col("yearmon")) - 1).alias("mi"), F.col("ret").alias("next_ret")
    )
    return panel.withColumn("mi", month_index(F.col("yearmon"))).join(nxt, ["stock", "mi"], "left").drop("mi")


def rank_ic(panel_next: DataFrame) -> DataFrame:
    """Per (yearmon, factor): Spearman correlation of the factor with next month's return.

    Average ranks of both sides are taken within the stocks having both; NULL
    when fewer than three or either side has a single distinct value. Every
    month of the panel has a row for each factor.
    """
    wide = panel_next.select("stock", "yearmon", "next_ret", *[F.col(f).cast("double").alias(f) for f in FACTORS])
    long = wide.unpivot(["stock", "yearmon", "next_ret"], list(FACTORS), "factor", "value")
    both = F.col("value").isNotNull() & F.col("next_ret").isNotNull()
    long = long.withColumns({c: F.when(both, F.col(c)) for c in ("value", "next_ret")})
    part = ["yearmon", "factor"]
    rv, _ = _average_rank("value", part)
    rr, _ = _average_rank("next_ret", part)
    ranked = long.select(*part, rv.alias("rv"), rr.alias("rr"))
    g = ranked.groupBy(*part).agg(F.count("rv").alias("n"), *_pearson_parts("rv", "rr"))
    return g.select(*part, "n", _pearson("rv", "rr").alias("ic"))


def quintile_returns(panel_next: DataFrame, min_stocks: int = 5) -> DataFrame:
    """Equal-weighted next-month return per (yearmon, factor, quintile)."""
    wide = panel_next.select("stock", "yearmon", "next_ret", *[F.col(f).cast("double").alias(f) for f in FACTORS])
    long = wide.unpivot(["stock", "yearmon", "next_ret"], list(FACTORS), "factor", "value")
    long = long.where(F.col("value").isNotNull() & F.col("next_ret").isNotNull())
    part = ["yearmon", "factor"]
    w = Window.partitionBy(*part).orderBy("value", "stock")
    n = F.count(F.lit(1)).over(Window.partitionBy(*part))
    pos = long.select(*part, "next_ret", F.row_number().over(w).alias("i"), n.alias("n"))
    pos = pos.where(F.col("n") >= min_stocks).withColumn(
        "quintile", (F.floor(5 * (F.col("i") - 1) / F.col("n")) + 1).cast("int")
    )
    return pos.groupBy(*part, "quintile").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.avg("next_ret").alias("mean_ret")
    )


def long_short(quintiles: DataFrame) -> DataFrame:
    """Top-minus-bottom quintile spread per factor: months, mean and t-statistic."""
    q = quintiles.groupBy("factor", "yearmon").agg(
        F.max(F.when(F.col("quintile") == 5, F.col("mean_ret"))).alias("q5"),
        F.max(F.when(F.col("quintile") == 1, F.col("mean_ret"))).alias("q1"),
    ).where(F.col("q5").isNotNull() & F.col("q1").isNotNull())
    s = q.groupBy("factor").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(F.col("q5") - F.col("q1")).alias("mean_spread"),
        F.stddev_samp(F.col("q5") - F.col("q1")).alias("sd"),
    )
    t = F.when((F.col("n_months") >= 2) & (F.col("sd") > 0),
               F.col("mean_spread") / (F.col("sd") / F.sqrt(F.col("n_months"))))
    return s.select("factor", "n_months", "mean_spread", t.alias("t_stat"))
