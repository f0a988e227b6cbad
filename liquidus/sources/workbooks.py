"""Decode a folder of ``.xlsx`` trade workbooks into cell rows, on the executors.

The folder is read with Spark's ``binaryFile`` source, one row per workbook,
and ``mapInPandas`` decodes each workbook's first sheet where the bytes are.
A workbook cannot be split, so parallelism is one file per row; the output
has the shape of the decoded cell table (``path``, ``row_no``, the cell text
of each column named in the header, and ``loaded_at``), so everything
downstream is the same job as for already decoded cells.

The reader handles what sheet exports contain: shared and inline strings,
numbers, booleans, skipped cells, and date serials in date-formatted cells,
which are written as ``YYYY-MM-DD`` text.

Spark's file listing skips folders whose names start with ``_`` or ``.``;
the folder's own listing table is what decides which files are read.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Send this module's functions to Python workers by value, so executors run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header names of the trade export and the cell table columns they fill.
TRADE_HEADERS = {
    "Stkcd": "stkcd",
    "Trddt": "trddt",
    "Prccls": "prccls",
    "Tolstknum": "tolstknum",
    "Tolstknva": "tolstknva",
    "Trdsta": "trdsta",
}
CELL_COLUMNS = ("stkcd", "trddt", "prccls", "tolstknum", "tolstknva", "trdsta")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show a date.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = date(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_name(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(_REL)
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in st.findall("m:numFmts/m:numFmt", _NS)
    }
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, "")).lower()
        if fmt in _DATE_FORMAT_IDS or (code and "y" in code and "d" in code):
            out.add(i)
    return out


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_name(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _column_index(ref) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            elif int(c.get("s", "0")) in dates:
                value = (_EPOCH + timedelta(days=int(float(v.text)))).isoformat()
            else:
                value = v.text
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for f in pdf.itertuples(index=False):
            rows = read_first_sheet(f.content)
            if not rows:
                continue
            header = [TRADE_HEADERS.get(h) if h else None for h in rows[0]]
            for row_no, row in enumerate(rows[1:]):
                rec = dict.fromkeys(CELL_COLUMNS)
                for col, val in zip(header, row):
                    if col:
                        rec[col] = val
                out.append((f.rel_path, row_no, *[rec[c] for c in CELL_COLUMNS], f.modificationTime))
        yield pd.DataFrame(out, columns=["path", "row_no", *CELL_COLUMNS, "loaded_at"])


CELL_SCHEMA = (
    "path string, row_no long, stkcd string, trddt string, prccls string, tolstknum string, "
    "tolstknva string, trdsta string, loaded_at timestamp"
)


def _listing(spark: SparkSession, root: str) -> DataFrame:
    """``binaryFile`` rows of every ``.xlsx`` under ``root`` with the root-relative path."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.xlsx"
    ).load(root)
    prefix = root.rstrip("/") + "/"
    local = F.regexp_replace(F.url_decode(F.col("path")), r"^file:", "")
    return raw.withColumn("rel_path", F.substring(local, F.length(F.lit(prefix)) + 1, 1 << 20))


def workbook_files_of(spark: SparkSession, root: str) -> DataFrame:
    """The folder listing (path relative to ``root``, bytes, modified) of every ``.xlsx`` file."""
    return _listing(spark, root).select(
        F.col("rel_path").alias("path"), F.col("length").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows of every ``.xlsx`` workbook under ``root`` (first sheet, header row excluded)."""
    files = _listing(spark, root).select("rel_path", "content", "modificationTime")
    decoded = files.mapInPandas(_decode_batches, CELL_SCHEMA)
    return decoded.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
