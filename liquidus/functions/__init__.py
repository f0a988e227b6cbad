"""Built-in column expressions for parsing cells, month keys and edge-case maths."""

from liquidus.functions.cells import (
    LABEL_CODES,
    bad_measure,
    is_blank,
    is_decimal_text,
    is_label_code,
    measure,
    number_or_null,
    parse_ymd,
    strip,
)
from liquidus.functions.months import (
    month_end,
    month_index,
    month_start,
    shift_yearmon,
    yearmon_from_index,
    yearmon_of,
)
from liquidus.functions.numeric import (
    finite_or_zero,
    ln_ieee,
    ln_positive,
    ratio_ieee_zero_fill,
    ratio_or_null,
)

__all__ = [
    "LABEL_CODES",
    "bad_measure",
    "finite_or_zero",
    "is_blank",
    "is_decimal_text",
    "is_label_code",
    "ln_ieee",
    "ln_positive",
    "measure",
    "month_end",
    "month_index",
    "month_start",
    "number_or_null",
    "parse_ymd",
    "ratio_ieee_zero_fill",
    "ratio_or_null",
    "shift_yearmon",
    "strip",
    "yearmon_from_index",
    "yearmon_of",
]
