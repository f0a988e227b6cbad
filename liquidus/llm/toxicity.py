"""Toxicity scores from a linear classifier over character n-grams.

Each feature says how common a hashed character n-gram is in the text, scaled by
its naive Bayes log-count ratio between toxic and other labelled texts. A
logistic regression on the scaled features gives the weights. Texts of any length are
scored whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.llm.linear import fit_logistic, sigmoid
from liquidus.llm.tables import texts_of

SIZES = (3, 4, 5)
BUCKET_BITS = 20  # the model weighs 4 MB


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hash bucket (0 for n-grams without evidence) and an intercept."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found, strength = strengths(text, self.weights != 0)
        return float(sigmoid(self.bias + self.weights[found] @ strength))


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash bucket of every character n-gram of the lower-cased text, repeats included."""
    chars = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    out, mixed = [], chars
    for n in range(2, max(SIZES) + 1):
        if len(chars) < n:
            break
        mixed = mixed[:-1] * np.uint32(0x9E3779B1)
        mixed += chars[n - 1 :]
        if n in SIZES:
            out.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def strengths(text: str | None, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct buckets among the ``used`` ones, each with a strength from 0 to 1.

    It rises with the n-gram's count and falls with the text's length, as any
    n-gram turns up by chance in a long text.
    """
    found = ngram_buckets(text)
    found, times = np.unique(found[used[found]], return_counts=True)
    return found, times / (times + max(len(text or ""), 200) / 2000)


def train(labelled: DataFrame, sample_per_class: int = 2500, n_features: int = 4000, l2: float = 1e-4) -> ToxicityModel:
    """Fit the classifier to rows of (text, toxic).

    At most ``sample_per_class`` rows of either class should be given (see
    ``training_sample``), which bounds what reaches the driver: document counts
    of the hash buckets, then the chosen features of the sampled rows. Rows
    without a label of 0 or 1 are ignored. With one class alone, the score of
    every text is 0.5 or on that class's side.
    """
    rows = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic, np.unique(ngram_buckets(text))] += 1
        bucket = np.flatnonzero(seen.sum(0))
        yield pd.DataFrame({"bucket": bucket, "clean": seen[0, bucket], "toxic": seen[1, bucket]})

    counts = rows.coalesce(16).mapInPandas(count, "bucket long, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = size.get(0, 0), size.get(1, 0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2.0)) - F.log((F.col("clean") + 1) / (clean + 2.0))
    # How surely the ratio differs from zero ranks the n-grams; rare ones have no sure ratio.
    surely = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.where("clean + toxic >= 3").select("bucket", ratio.alias("ratio"), surely.alias("surely"))
    best = best.orderBy(F.desc("surely"), "bucket").limit(n_features).toPandas()
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    ratios[best["bucket"].to_numpy(np.int64)] = best["ratio"]

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([strengths(text, ratios != 0) for text in batch["text"]], columns=["found", "strength"])
            yield found.assign(toxic=batch["toxic"].to_numpy())

    sample = rows.mapInPandas(chosen, "found array<long>, strength array<double>, toxic int").toArrow().to_pandas()
    if sample.empty:
        return ToxicityModel(ratios * 0, 0.0)
    row = np.repeat(np.arange(len(sample)), sample["found"].map(len))
    bucket = np.concatenate([np.asarray(x, np.int64) for x in sample["found"]])
    value = ratios[bucket] * np.concatenate([np.asarray(x, float) for x in sample["strength"]])
    used, col = np.unique(bucket, return_inverse=True)
    target = sample["toxic"].to_numpy(float)
    # Half-way (on a log scale) to giving both classes the same weight, since toxic texts are rare.
    weight = np.where(target == 1, (max(clean, 1) / max(toxic, 1)) ** 0.5, 1.0)
    coef, bias = fit_logistic(row, col, value, target, weight, len(used), l2, 400)
    weights = np.zeros_like(ratios)
    weights[used] = coef * ratios[used]
    return ToxicityModel(weights, bias)


def training_sample(documents: DataFrame, labels: DataFrame, sample_per_class: int = 2500) -> DataFrame:
    """(text, toxic) of up to ``sample_per_class`` labelled documents of either class, chosen by hash of doc_id.

    The chosen ids are bounded by that parameter, so they are broadcast and the texts don't move.
    """
    drawn = [
        labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
        for kind in (0, 1)
    ]
    return texts_of(documents).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic")


def toxicity_scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A function that gives the score of a text column; null and empty texts score like one without evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x) for x in texts], dtype=float)

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id and score (0 to 1, higher: more likely toxic).

    Repeated rows are scored each; other columns are ignored.
    """
    return texts_of(documents).select("doc_id", toxicity_scorer(documents.sparkSession, model)("text").alias("score"))
