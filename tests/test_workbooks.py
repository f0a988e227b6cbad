"""Workbooks written as real .xlsx files decode into cell rows that the cleaning accepts."""

from __future__ import annotations

import os
import tempfile
import zipfile

from liquidus.operators import cleaning
from liquidus.sources import workbooks
from liquidus.sources.discovery import discover_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    return chr(65 + i)


def write_xlsx(path: str, rows: list[list], date_cols: tuple[int, ...] = ()) -> None:
    """A minimal workbook: shared strings for text, numbers as values, date serials styled as dates."""
    strings: list[str] = []
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if v not in strings:
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            elif c in date_cols:
                cells.append(f'<c r="{ref}" s="1"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    wb = (f'<workbook xmlns="{_MAIN}" xmlns:r="{_R}"><sheets>'
          f'<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    styles = (f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/>'
              '</cellXfs></styleSheet>')
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)


HEADER = ["Stkcd", "Trddt", "Prccls", "Tolstknum", "Tolstknva", "Trdsta"]
LABELS = [["证券代码", "交易日期", "收盘价", "成交股数", "成交金额", "交易状态"],
          ["没有单位", "没有单位", "元", "股", "元", "没有单位"]]


def test_decode_and_clean(spark):
    root = tempfile.mkdtemp(prefix="wb-test-")
    # Made-up daily rows for the test; 43833 is the date serial of 2020-01-03.
    write_xlsx(os.path.join(root, "LT_a.xlsx"), [HEADER, *LABELS,
               ["000001", "2020-01-02", 10.5, 1000, 10500, "1"],
               ["000001", 43833, 11, None, None, "1"]], date_cols=(1,))
    write_xlsx(os.path.join(root, "旧 版", "LT_b.xlsx"), [HEADER, *LABELS,
               ["000002", "2020-1-6", 3, 5, 15, None]])
    write_xlsx(os.path.join(root, "NewExport", "LT_c.xlsx"), [HEADER, *LABELS,
               ["000003", "2020-01-06", 3, 5, 15, "1"]])

    listing = workbooks.workbook_files_of(spark, root)
    assert {r["path"] for r in discover_workbooks(listing).collect()} == {"LT_a.xlsx", "旧 版/LT_b.xlsx"}

    cells = workbooks.decode_workbooks(spark, root)
    got = {(r["path"], r["row_no"]): r for r in cells.collect()}
    assert got[("LT_a.xlsx", 0)]["stkcd"] == "证券代码"
    assert got[("LT_a.xlsx", 3)]["trddt"] == "2020-01-03"

    trades = cleaning.clean_trades(cells, listing)
    rows = {(r["path"], r["row_no"]): r for r in trades.collect()}
    assert set(rows) == {("LT_a.xlsx", 2), ("LT_a.xlsx", 3), ("旧 版/LT_b.xlsx", 2)}
    assert rows[("LT_a.xlsx", 3)]["volume"] == 0.0
    assert rows[("LT_a.xlsx", 2)]["amount"] == 10500.0
    assert rows[("旧 版/LT_b.xlsx", 2)]["trdsta"] is None
