"""From raw documents to packed training sequences, in stages that are each written and read again.

Every stage takes the documents that the one before it kept. All but the last
return rows with the columns of ``documents``; the last returns the packing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.llm import decontamination, packing, quality, shingle_join, toxicity
from liquidus.llm.tables import read_table, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for each row, and the texts with that number as doc_id.

    Ids can be missing or repeated, so each row is judged under its number. The
    numbers are written with the rows, as a second reading could number them anew.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    return rows, rows.select(F.col("_row").alias("doc_id"), "text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered ``rows`` without those whose number is a rejected doc_id."""
    rejected = stored(rejected.select(F.col("doc_id").alias("_row")), "rejected")
    return rows.join(rejected, "_row", "left_anti").drop("_row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised quality classifier rejects, empty ones included."""
    rows, texts = _numbered(docs)
    described = stored(quality.describe(texts), "described")
    return _without(rows, quality.score_quality(described, quality.train(described)).where(f"score < {LEAST_QUALITY}"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on the folder's labels, rejects.

    All stay where the labels of these documents don't tell toxic texts from
    others: the classifier would then give every text the same verdict.
    """
    sample = toxicity.training_sample(docs, read_table(spark, sf_dir, "labels"))
    if sample.select("toxic").distinct().count() < 2:
        return docs
    model = toxicity.train(sample)
    if not model.weights.any():
        return docs
    score = toxicity.toxicity_scorer(spark, model)
    return docs.where(score("text") < MOST_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, if any has one."""
    rows, texts = _numbered(docs)
    groups = stored(shingle_join.near_duplicates(texts).select("doc_id", "component_id"), "groups")
    # A group's other members name it, so only those and the rows they name need their ids.
    others = groups.where("doc_id != component_id")
    members = others.union(others.select("component_id", "component_id").distinct())
    members = stored(members.join(rows.select(F.col("_row").alias("doc_id"), F.col("doc_id").alias("id")), "doc_id"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "doc_id")).alias("first"))
    return _without(rows, members.join(first.select(F.col("first.doc_id").alias("doc_id")), "doc_id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the folder's benchmark."""
    rows, texts = _numbered(docs)
    return _without(rows, decontamination.contamination(texts, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
