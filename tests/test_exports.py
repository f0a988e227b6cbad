"""CSV exports keep a header, a byte-order mark per file, row order, leading zeros and infinities."""

from __future__ import annotations

import glob
import math
import os
import tempfile

from liquidus.sources import sinks


def test_csv_round_trip(spark):
    inf = float("inf")
    # Made-up factor rows for the test, with infinities, NaN and blanks.
    rows = [
        ("000010", 202002, 1.5, inf, 3, None, 0.25),
        ("000002", 202001, -inf, float("nan"), 0, 2.0, None),
        ("000002", 202003, None, 0.1, None, 1e7, 1e-9),
        ("000010", 202001, 2.0, 0.0, 1, 0.0, 0.0),
    ]
    panel = spark.createDataFrame(
        rows, "stock string, yearmon int, dolvol double, turn double, zero long, std_dolvol double, std_turn double"
    ).repartition(3)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "export")
    sinks.write_csv_with_bom(sinks.factor_export_frame(panel), out, ("Stkcd", "Yearmon"))

    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    assert parts
    lines = []
    for p in parts:
        with open(p, "rb") as fh:
            raw = fh.read()
        if not raw:
            continue
        assert raw.startswith("﻿Stkcd,Yearmon,dolvol,turn,zero,std_dolvol,std_turn".encode("utf-8"))
        lines += raw.decode("utf-8").splitlines()[1:]
    keys = [(ln.split(",")[0], int(ln.split(",")[1])) for ln in lines]
    assert keys == sorted(keys)
    assert keys[0] == ("000002", 202001)

    back = {(r["Stkcd"], r["Yearmon"]): r for r in sinks.read_csv_export(spark, out, sinks.FACTOR_EXPORT_SCHEMA).collect()}
    assert back[("000010", 202002)]["turn"] == inf
    assert back[("000002", 202001)]["dolvol"] == -inf
    assert math.isnan(back[("000002", 202001)]["turn"])
    assert back[("000002", 202003)]["dolvol"] is None and back[("000002", 202003)]["zero"] is None
    assert back[("000002", 202003)]["std_dolvol"] == 1e7
