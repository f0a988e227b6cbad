"""Named jobs over a data folder with documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.llm import chosen_paths, decontamination, hilbert, neighbours, packing, quality, shingle_join, token_counts, toxicity, url_filter
from liquidus.llm.tables import read_table, stored

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the ids are held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = toxicity.score_toxicity(documents, toxicity.train(toxicity.training_sample(documents, labels)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 2048, 0)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL under the host and path rules of ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), "page_id", rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from heuristics alone."""
    described = stored(quality.describe(read_table(spark, folder, "documents")), "described")
    return quality.score_quality(described, quality.train(described))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a BPE vocabulary of 32,000 pieces."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        return token_counts.count_tokens(read_table(spark, folder, "documents"), file.read())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, close in source, language and length."""
    documents = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    digest = F.crc32(F.col("text").cast("binary"))
    rows = stored(documents.select("doc_id", size.alias("size"), digest.alias("text_crc32"), "lang", "source"), "sizes")
    sharded = hilbert.shard_along_curve(rows, "doc_id", ["source", "lang", "size"], 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark item, in windows of 13 words."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    rows = read_table(spark, folder, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 50 = 0"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their five-word shingles, and the one to keep of each."""
    groups = chosen_paths.near_duplicate_groups(read_table(spark, folder, "documents"), words=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
