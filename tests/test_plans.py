"""Physical plans of the factor queries stay in the JVM and partition their windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from liquidus.plans import cross_section, panel, returns

PYTHON_OPERATORS = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("query", [
    panel.factor_panel_frame, panel.factor_panel_as_coded, panel.trailing_turnover_as_coded,
    returns.beta_idiovol, returns.momentum_12_1, cross_section.factor_rank_ic,
])
def test_no_python_and_no_unpartitioned_window_on_rows(spark, sf0001, query):
    text = _plan(query(spark, sf0001))
    assert not any(op in text for op in PYTHON_OPERATORS)
    for line in text.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = re.search(r"windowspecdefinition\(([^,]*)", line).group(1)
            # only the numbering of the distinct axis months may run as one global window
            if spec.strip().endswith("ASC NULLS FIRST"):
                assert "dense_rank" in line


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = _plan(cross_section.distinct_stocks_approx(spark, sf0001))
    cell_scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "stkcd" in ln]
    assert cell_scans
    for ln in cell_scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", ln).group(1)
        assert not {"trdsta", "loaded_at", "row_no"} & {c.split("#")[0] for c in columns.split(",")}
