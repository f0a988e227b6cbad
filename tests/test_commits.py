"""Micro-batch outputs are written once per batch and read back only when committed."""

from __future__ import annotations

import os
import tempfile

from liquidus.streaming import commits


def test_replayed_batch_is_skipped_and_uncommitted_attempts_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="commits-test-")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert commits.write_batch(rows, root, 0)
    assert not commits.write_batch(rows, root, 0)
    # an attempt that failed before its commit record: data present, never read
    rows.write.parquet(os.path.join(root, "data", "batch_id=1", "attempt=unfinished"))
    assert commits.committed_batches(spark, root) == [0]
    got = sorted((r["batch_id"], r["k"]) for r in commits.read_committed(spark, root, "k string, v int").collect())
    assert got == [(0, "a"), (0, "b")]


def test_empty_log_reads_as_no_rows(spark):
    root = tempfile.mkdtemp(prefix="commits-empty-")
    assert commits.committed_batches(spark, root) == []
    assert commits.read_committed(spark, root, "k string").count() == 0
