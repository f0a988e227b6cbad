"""The return model recovers a planted signal on held-out months."""

from __future__ import annotations

import random

from liquidus.operators import model
from liquidus.plans import cross_section


def test_held_out_accuracy_on_planted_signal(spark):
    rng = random.Random(7)
    rows = []
    for month in range(24):
        yearmon = 202001 + (month // 12) * 100 + month % 12
        for s in range(40):
            ranks = [rng.uniform(-1, 1) for _ in model.RANK_FEATURES]
            dummies = [0.0] * len(model.SECTION_FEATURES)
            dummies[s % 3] = 1.0
            ret = 0.05 * ranks[0] - 0.03 * ranks[1] + 0.01 * dummies[0] + rng.gauss(0, 0.005)
            rows.append((f"{s:06d}", yearmon, ret, *ranks, *dummies))
    cols = ["stock", "yearmon", "next_ret", *model.RANK_FEATURES, *model.SECTION_FEATURES]
    frame = spark.createDataFrame(rows, cols)
    scores = {r["split"]: r for r in model.held_out_scores(model.fit_and_predict(frame)).collect()}
    test = scores["test"]
    assert test["n"] > 0
    assert test["rmse"] < 0.3 * test["baseline_rmse"]


def test_model_query_runs_on_the_tables(spark, sf0001):
    preds = cross_section.return_model_from_factors(spark, sf0001)
    splits = {r["split"] for r in preds.select("split").distinct().collect()}
    assert splits <= {"train", "test"} and "train" in splits
    assert preds.where("prediction IS NULL").count() == 0
