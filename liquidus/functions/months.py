"""Month arithmetic on integer keys.

``yearmon`` is the ``YYYYMM`` integer used as the panel's month key. Lags are
never computed on it directly; instead it maps to a month index (months since
year 0), where t - k is plain subtraction and December is followed by January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yearmon_of(d: Column) -> Column:
    """``YYYYMM`` integer of a date."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_index(yearmon: Column) -> Column:
    """Months since January of year 0 for a ``YYYYMM`` key."""
    return ((F.floor(yearmon / 100) * 12) + (yearmon % 100) - 1).cast("int")


def yearmon_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`."""
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def month_start(yearmon: Column) -> Column:
    """First day of the month of a ``YYYYMM`` key."""
    return F.make_date(F.floor(yearmon / 100).cast("int"), (yearmon % 100).cast("int"), F.lit(1))


def month_end(yearmon: Column) -> Column:
    """Last day of the month of a ``YYYYMM`` key."""
    return F.last_day(month_start(yearmon))


def shift_yearmon(yearmon: Column, k: int) -> Column:
    """The ``YYYYMM`` key k calendar months later (k may be negative)."""
    return yearmon_from_index(month_index(yearmon) + F.lit(k))
