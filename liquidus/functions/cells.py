"""Column expressions that turn raw spreadsheet cell text into typed values.

Every helper returns a ``Column`` built from built-in Spark functions, so the
parsing runs inside whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label rows that every exported sheet carries right under its header:
# "security code" and "no unit", in the order they appear.
LABEL_CODES = ("证券代码", "没有单位")

# A calendar date written year-month-day: four-digit year, one- or
# two-digit month and day.
_YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# White space removed around cell text: space, tab, line breaks, form feed,
# vertical tab and the no-break space that spreadsheet exports use.
_WHITE_SPACE = " \t\n\r\f\x0b\u00a0"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True for a null cell or one holding only white space."""
    return c.isNull() | (strip(c) == "")


def is_label_code(code: Column) -> Column:
    """True when the code cell holds one of the two label texts (null-safe)."""
    return F.coalesce(code.isin(*LABEL_CODES), F.lit(False))


def parse_ymd(c: Column) -> Column:
    """Parse ``YYYY-M-D`` text to a date; NULL when the text is not a real day.

    The regular expression pins the shape (a four-digit year) and
    ``try_to_date`` rejects impossible days such as 2019-02-30 or month 13.
    """
    txt = strip(c)
    return F.when(txt.rlike(_YMD_PATTERN), F.try_to_date(txt, "yyyy-M-d"))


def is_decimal_text(c: Column) -> Column:
    """True when the stripped text is a decimal number (sign and exponent allowed)."""
    return strip(c).rlike(_DECIMAL_PATTERN)


def number_or_null(c: Column) -> Column:
    """The cell as a double; NULL when blank or not a decimal number."""
    txt = strip(c)
    return F.when(txt.rlike(_DECIMAL_PATTERN), txt.try_cast("double"))


def measure(c: Column) -> Column:
    """A trade measure cell: blank becomes 0, decimal text becomes its value.

    Rows whose measure is non-blank and not a number are quarantined before
    this is used, so the NULL branch never reaches the output.
    """
    return F.when(is_blank(c), F.lit(0.0)).otherwise(number_or_null(c))


def bad_measure(c: Column) -> Column:
    """True when the cell is non-blank text that is not a decimal number."""
    return ~is_blank(c) & ~is_decimal_text(c)
