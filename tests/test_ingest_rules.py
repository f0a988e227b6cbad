"""File discovery, cleaning rules, quarantine reasons and the ingest failure on an empty folder."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from liquidus.operators import cleaning
from liquidus.sources.discovery import NoWorkbooksFound, discover_workbooks, require_workbooks

LISTING = [
    ("LT_a.xlsx", True),
    ("y/LT_N.xlsx", True),
    ("new/LT_d.xlsx", True),
    ("旧 版/LT_g.xlsx", True),
    ("_old/LT_h.xlsx", True),
    (".h/LT_i.xlsx", True),
    ("New/LT_b.xlsx", False),
    ("y/oldN/z/LT_c.xlsx", False),
    ("lt_e.xlsx", False),
    ("TRD_x.xlsx", False),
    ("LT_f.xls", False),
    ("LT_k.XLSX", False),
]


def _files(spark, paths):
    return spark.createDataFrame(
        [(p, 100, datetime(2020, 1, 1)) for p in paths], "path string, bytes long, modified timestamp_ntz"
    )


def test_discovery_rules(spark):
    got = {r["path"] for r in discover_workbooks(_files(spark, [p for p, _ in LISTING])).collect()}
    assert got == {p for p, read in LISTING if read}


def test_no_matching_workbook_names_folder_and_prefix(spark):
    with pytest.raises(NoWorkbooksFound, match="LT.*/data/export"):
        require_workbooks(discover_workbooks(_files(spark, ["readme.txt", "New/LT_a.xlsx"])), "/data/export")


# Made-up sheet rows for the test, including deliberately broken cells.
CELLS = [
    (0, "证券代码", "交易日期", "收盘价", "成交股数", "成交金额"),
    (1, "没有单位", "没有单位", "元", "股", "元"),
    (2, "000001", "2020-01-02", "10.5", "1000", "10500"),
    (3, "000001", "2020-1-3", "1.2e+1", "", None),
    (4, "", "2020-01-06", "10", "1", "1"),
    (5, "000001", "2019-02-30", "10", "1", "1"),
    (6, "000001", "2020-13-01", "10", "1", "1"),
    (7, "000001", "2020-01-07", "n/a", "1", "1"),
    (8, None, None, None, None, None),
    (9, "000002", " 2020-01-08 ", " 3 ", "-5", "-1.5"),
    (10, "000002", "20-01-08", "1", "1", "1"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("f/LT_x.xlsx", n, c, d, p, v, a, "1", datetime(2020, 2, 1)) for n, c, d, p, v, a in CELLS]
    cells = spark.createDataFrame(
        rows,
        "path string, row_no long, stkcd string, trddt string, prccls string, tolstknum string, "
        "tolstknva string, trdsta string, loaded_at timestamp_ntz",
    )
    return cleaning.classify_trade_cells(cells)


def test_quarantine_reasons(classified):
    got = {r["row_no"]: r["reason"] for r in cleaning.quarantined_trades(classified).collect()}
    assert got == {4: "missing_code", 5: "bad_date", 6: "bad_date", 7: "bad_number", 8: "missing_code",
                   10: "bad_date"}


def test_valid_rows_are_typed_and_zero_filled(classified):
    rows = {r["row_no"]: r for r in cleaning.valid_trades(classified).collect()}
    assert set(rows) == {2, 3, 9}
    assert rows[3]["price"] == 12.0 and rows[3]["volume"] == 0.0 and rows[3]["amount"] == 0.0
    assert rows[3]["blank_measure"] and not rows[2]["blank_measure"]
    assert rows[3]["date_key"] == "20200103" and rows[3]["yearmon"] == 202001
    assert rows[9]["amount"] == -1.5 and rows[9]["stock"] == "000002"


def test_every_non_label_row_lands_exactly_once(classified):
    valid = {r["row_no"] for r in cleaning.valid_trades(classified).collect()}
    bad = {r["row_no"] for r in cleaning.quarantined_trades(classified).collect()}
    assert not valid & bad
    assert valid | bad == {n for n, *_ in CELLS} - {0, 1}


def test_capital_changes_skip_two_rows_and_keep_zero(spark):
    # Made-up change rows for the test.
    rows = [
        ("c.xlsx", 0, "000001", "2020-01-01", "5", "5"),
        ("c.xlsx", 1, "000001", "2020-01-01", "5", "5"),
        ("c.xlsx", 2, "000001", "2020-1-5", "0", ""),
        ("c.xlsx", 3, "000001", "2020-02-30", "7", "7"),
        ("c.xlsx", 4, " ", "2020-03-01", "7", "7"),
        ("c.xlsx", 5, "000002", "2020-03-01", "", "x"),
    ]
    cells = spark.createDataFrame(rows, "path string, row_no long, stkcd string, shrchgdt string, nshra string, "
                                        "nshrttl string")
    clean = {r["row_no"]: r for r in cleaning.clean_capital_changes(cells).collect()}
    assert set(clean) == {2, 5}
    assert clean[2]["shares"] == 0.0 and clean[2]["total_shares"] is None
    assert clean[5]["shares"] is None
    bad = {r["row_no"]: r["reason"] for r in cleaning.quarantined_changes(cells).collect()}
    assert bad == {3: "bad_date", 4: "missing_code"}


def test_ingest_query_fails_naming_folder_and_prefix(spark):
    from liquidus.plans import ingest

    folder = tempfile.mkdtemp(prefix="no-workbooks-")
    # Made-up listing for the test: only files that the rules do not read.
    _files(spark, ["readme.txt", "NewExport/LT_a.xlsx", "lt_b.xlsx"]).write.parquet(
        os.path.join(folder, "workbook_files.parquet")
    )
    spark.createDataFrame(
        [("NewExport/LT_a.xlsx", 0, "000001", "2020-01-02", "1", "1", "1", "1", datetime(2020, 2, 1))],
        "path string, row_no long, stkcd string, trddt string, prccls string, tolstknum string, "
        "tolstknva string, trdsta string, loaded_at timestamp_ntz",
    ).write.parquet(os.path.join(folder, "trade_cells.parquet"))
    with pytest.raises(NoWorkbooksFound, match=f"LT.*{folder}"):
        ingest.ingest_trade_workbooks(spark, folder)
