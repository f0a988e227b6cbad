"""Stages of the corpus pipeline on small made-up rows with missing and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)) + "."


def kept(docs):
    assert docs.columns == ["doc_id", "text", "source"]
    return sorted(((r["doc_id"], r["source"]) for r in docs.collect()), key=str)


def test_one_of_each_group_stays_whatever_its_rows_ids(spark, tmp_path):
    a, b, c, d = map(prose, range(4))
    rows = [(None, a, "a"), (7, a, "a"), (3, a + " end", "a"), (5, b, "b"), (5, b, "b"), (None, c, "c"), (None, c, "c"), (5, d, "d"), (None, None, "e"), (None, None, "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = kept(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)))
    assert out == sorted([(3, "a"), (5, "b"), (None, "c"), (5, "d"), (None, "e"), (None, "e")], key=str)


def test_rows_without_an_id_are_judged_too(spark, tmp_path):
    # Made-up junk and a made-up benchmark item.
    junk, passage = "BUY!! NOW!! " * 40, prose(100, 30)
    rows = [(i, prose(i), "fine") for i in range(60)] + [(None, prose(60), "fine"), (None, junk, "junk"), (1, junk, "junk"), (None, "", "junk")]
    good = corpus_pipeline.drop_low_quality(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert kept(good) == sorted([(i, "fine") for i in [*range(60), None]], key=str)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, passage, "copied"), (1, passage, "copied"), (1, prose(1), "own"), (None, prose(2), "own")], SCHEMA)
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == sorted([(1, "own"), (None, "own")], key=str)


@pytest.mark.parametrize("labels", [[], [(99, 1), (98, 0)], [(1, None)], [(i, 1) for i in range(9)], [(1, 0), (2, 1)]])
def test_all_documents_stay_where_labels_teach_nothing(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(i, prose(i), "fine") for i in range(20)], SCHEMA)
    assert kept(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == sorted([(i, "fine") for i in range(20)], key=str)
