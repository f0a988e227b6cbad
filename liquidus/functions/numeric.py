"""Numeric expressions with explicit edge-case rules.

Spark (ANSI mode) returns NULL for ``ln`` of a non-positive number and raises
on division by zero. The factor definitions need either NULL for undefined
values, or IEEE results (infinity, NaN) for the as-coded presets, so each
case is spelled out with ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


def nan() -> Column:
    return F.lit(float("nan"))


def ln_positive(x: Column) -> Column:
    """Natural log when x > 0, else NULL."""
    return F.when(x > 0, F.log(x))


def ln_ieee(x: Column) -> Column:
    """Natural log with IEEE edge cases: ln(0) = -inf, ln(x<0) = NaN."""
    return (
        F.when(x > 0, F.log(x))
        .when(x == 0, neg_inf())
        .when(x < 0, nan())
    )


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def ratio_ieee_zero_fill(num: Column, den: Column) -> Column:
    """num / den with IEEE division by zero, and 0/0 (NaN) made 0.

    x/0 is +inf or -inf by the sign of x; 0/0 becomes 0, as a blanket
    zero-fill of missing values would make it.
    """
    return (
        F.when(den != 0, num / den)
        .when(num > 0, pos_inf())
        .when(num < 0, neg_inf())
        .otherwise(F.lit(0.0))
    )


def finite_or_zero(x: Column) -> Column:
    """Map NULL, NaN and +/-inf to 0, keep finite values."""
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == pos_inf()), F.lit(0.0)).otherwise(x)
