"""Which files of the export folder hold trade rows.

A path is read when its file name starts with the prefix (``LT``) and ends
with ``.xlsx``, both case-sensitive, and no directory below the export root
contains a capital ``N`` (folders such as ``NewExport/`` or ``Nov_redo/`` hold
copies that must not be read). The file name itself is not tested for ``N``.
Folders starting with ``_`` or ``.`` are read like any other.

The rule is a pure function of the path text, so it is a narrow filter that
can be applied to the listing and to the cell rows alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_PREFIX = "LT"
WORKBOOK_SUFFIX = ".xlsx"
EXCLUDED_DIR_MARK = "N"


def is_read_path(path: Column, prefix: str = TRADE_PREFIX) -> Column:
    """True when a root-relative, ``/``-separated path is a workbook to read."""
    name = F.element_at(F.split(path, "/"), -1)
    directory = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return (
        name.startswith(prefix)
        & name.endswith(WORKBOOK_SUFFIX)
        & ~directory.contains(EXCLUDED_DIR_MARK)
    )


def discover_workbooks(files: DataFrame, prefix: str = TRADE_PREFIX) -> DataFrame:
    """The listing rows (path, bytes, modified) of the workbooks that are read."""
    return files.select("path", "bytes", "modified").where(is_read_path(F.col("path"), prefix))


class NoWorkbooksFound(RuntimeError):
    """Raised when the folder holds no workbook that matches the file rules."""


def require_workbooks(discovered: DataFrame, folder: str, prefix: str = TRADE_PREFIX) -> None:
    """Fail early, naming the folder and prefix, when discovery matched nothing."""
    if discovered.isEmpty():
        raise NoWorkbooksFound(
            f"no workbook named {prefix}*{WORKBOOK_SUFFIX} outside folders containing "
            f"'{EXCLUDED_DIR_MARK}' was found under {folder}"
        )
