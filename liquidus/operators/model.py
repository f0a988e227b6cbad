"""A model of next-month stock returns from rank-scaled liquidity factors and industry dummies.

Features are the five cross-sectionally rank-scaled factors (a missing value
is set to 0, the middle of the [-1, 1] scale) and the 19 section indicators.
Months are split in time order: the earliest share of months trains the
model and the later months are held out, so the model never sees the future
it is scored on. The fit is Spark ML's distributed linear regression, whose
normal-equation solver aggregates X'X across the cluster.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquidus.session import ensure_checkpoint_dir

RANK_FEATURES = ("dolvol_rank", "turn_rank", "zero_rank", "std_dolvol_rank", "std_turn_rank")
SECTION_FEATURES = tuple(f"ind_{s}" for s in "abcdefghijklmnopqrs")
TRAIN_SHARE = 0.8
REG_PARAM = 1e-4


def model_frame(ranked: DataFrame, dummies: DataFrame, panel_next: DataFrame) -> DataFrame:
    """One row per panel row with a next-month return: features and the label ``next_ret``."""
    labels = panel_next.where(F.col("next_ret").isNotNull()).select("stock", "yearmon", "next_ret")
    frame = labels.join(ranked, ["stock", "yearmon"]).join(
        dummies.select("stock", "yearmon", *SECTION_FEATURES), ["stock", "yearmon"], "left"
    )
    return frame.select(
        "stock", "yearmon", "next_ret",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RANK_FEATURES],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in SECTION_FEATURES],
    )


def time_split(frame: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` = train for the earliest share of months, test for the rest."""
    months = frame.select("yearmon").distinct()
    cutoff = months.select(F.percentile_approx("yearmon", train_share, 10000)).scalar()
    return frame.withColumn("split", F.when(F.col("yearmon") <= cutoff, "train").otherwise("test"))


def fit_and_predict(frame: DataFrame, features: tuple[str, ...] = RANK_FEATURES + SECTION_FEATURES,
                    reg_param: float = REG_PARAM) -> DataFrame:
    """Fit on the train months and return every row with its ``prediction`` and ``split``.

    The model frame (one row per panel row) is checkpointed to the session's
    checkpoint folder first, so the passes of the solver and the scoring do
    not re-derive it from the daily rows.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    split = time_split(frame.checkpoint())
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(split)
    lr = LinearRegression(featuresCol="features", labelCol="next_ret", regParam=reg_param,
                          elasticNetParam=0.0, solver="normal")
    model = lr.fit(assembled.where(F.col("split") == "train"))
    return model.transform(assembled).select("stock", "yearmon", "split", "next_ret", "prediction")


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """Per split: rows, root mean squared error, and that of predicting the train mean."""
    train_mean = predictions.where(F.col("split") == "train").select(F.avg("next_ret")).scalar()
    err = F.col("prediction") - F.col("next_ret")
    base = F.col("train_mean") - F.col("next_ret")
    return predictions.withColumn("train_mean", train_mean).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )
