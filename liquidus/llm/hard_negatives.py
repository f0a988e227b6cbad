"""Hard negatives by inner product, through an inverted multi-index with certain bounds.

Vectors are cut in half and each half belongs to the nearest word of its own
codebook, so a pair of words names a cell. An anchor's product with a half is at
most its product with the word plus its length times the word's radius. The sum
of both bounds limits every score in a cell. A heap visits cells from the highest
bound down, in rounds, and an anchor is done when what it has found beats the
bound of the next cell. So results are exact, and the codebooks only decide how
many cells are visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.tables import stored

_ROWS, _ANCHORS = 2000, 500  # the most that one comparison holds of each
_FIRST_CELLS = 16
_WANTS = "array<struct<want:long,high:long,low:long>>"


def codebook(halves: np.ndarray, words: int, turns: int = 10) -> np.ndarray:
    """Centres of at most ``words`` clusters, by k-means from evenly spaced rows."""
    centres = halves[np.linspace(0, len(halves) - 1, min(words, len(halves))).astype(int)].astype(float)
    for _ in range(turns):
        nearest = nearest_word(halves, centres)
        size = np.bincount(nearest, minlength=len(centres))
        for k in np.flatnonzero(size):
            centres[k] = halves[nearest == k].mean(0)
    return centres


def nearest_word(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * halves @ centres.T).argmin(1)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the radius of each word, and which cells hold rows."""

    words: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    filled: np.ndarray

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[int, float]]:
        """Cells with rows and the highest score possible in each, from the highest down."""
        cut = self.words[0].shape[1]
        orders, bounds = [], []
        for words, radii, half in zip(self.words, self.radii, (anchor[:cut], anchor[cut:])):
            bound = words @ half + np.linalg.norm(half) * radii
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]])
        heap = [(-(bounds[0][0] + bounds[1][0]), 0, 0)]
        while heap:
            bound, i, k = heappop(heap)
            if k + 1 < len(bounds[1]):
                heappush(heap, (-(bounds[0][i] + bounds[1][k + 1]), i, k + 1))
            if not k and i + 1 < len(bounds[0]):
                heappush(heap, (-(bounds[0][i + 1] + bounds[1][0]), i + 1, 0))
            cell = int(orders[0][i] * len(bounds[1]) + orders[1][k])
            if self.filled[cell]:
                yield cell, -bound + 1e-9 * abs(bound) + 1e-3  # more than rounding can hide


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact while they fit 64 bits."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def build_index(rows: DataFrame, sample_rows: int, rows_per_cell: int) -> tuple[MultiIndex, DataFrame]:
    """The index, and ``rows`` with their cell and a block of it; codebooks are fitted to ``sample_rows`` rows at most."""
    spark = rows.sparkSession
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow().to_pandas()["vector"]
    sample = np.stack(sample).astype(float)
    cut = max(1, sample.shape[1] // 2)
    # Fewer than 16 sampled rows a word would leave its place to chance.
    n_words = int(np.clip(np.sqrt(total / rows_per_cell), 1, max(1, len(sample) // 16)))
    words = codebook(sample[:, :cut], n_words), codebook(sample[:, cut:], n_words)
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("first int, second int, first_far double, second_far double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        data, out = np.stack(vectors).astype(float), {}
        for name, centres, half in zip(("first", "second"), shared.value, (data[:, :cut], data[:, cut:])):
            out[name] = nearest_word(half, centres)
            out[f"{name}_far"] = np.linalg.norm(half - centres[out[name]], axis=1)
        return pd.DataFrame(out)[["first", "second", "first_far", "second_far"]]

    placed = stored(rows.withColumn("p", place("vector")).select("*", "p.*").drop("p"), "placed")
    radii = []
    for name, centres in zip(("first", "second"), words):
        far = np.zeros(len(centres))
        for r in placed.groupBy(name).agg(F.max(f"{name}_far").alias("far")).collect():  # one row for each word
            far[r[name]] = r["far"]
        radii.append(far)
    placed = placed.withColumn("cell", F.col("first") * len(words[1]) + F.col("second"))
    sizes = stored(placed.groupBy("cell").agg(F.ceil(F.count("*") / _ROWS).cast("int").alias("blocks")), "cells")
    filled = np.zeros(len(words[0]) * len(words[1]), bool)
    filled[[r["cell"] for r in sizes.select("cell").collect()]] = True  # no more cells than pairs of words
    blocks = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    placed = placed.join(F.broadcast(sizes), "cell").select("id", "label", "vector", "cell", blocks.alias("block"), "blocks")
    return MultiIndex(words, tuple(radii), filled), stored(placed, "multi_index")


def best_in_windows(anchors: DataFrame, index: MultiIndex, placed: DataFrame, same_label: bool, most: int) -> DataFrame:
    """anchor, want, rank, id and score: for each want, the ``most`` best rows with a score from ``low`` to ``high``.

    ``anchors`` (anchor, label, vector, wants) look among rows of their own or of
    another label, and never find themselves. Ties go to the smaller id.
    """
    shared = anchors.sparkSession.sparkContext.broadcast(index)
    sizes = F.broadcast(placed.select("cell", "blocks").distinct())  # one row for each cell
    seen, step, found = 0, _FIRST_CELLS, None
    waiting = stored(anchors, "anchors")
    while not waiting.isEmpty():

        def visits(first: int, number: int):
            @F.pandas_udf("cells array<int>, bound double")
            def next_cells(vectors: pd.Series) -> pd.DataFrame:
                out = []
                for vector in vectors:
                    cells = []
                    bound = -np.inf
                    for at, (cell, highest) in enumerate(shared.value.cells(np.asarray(vector, float))):
                        if at == first + number:
                            bound = highest
                            break
                        if at >= first:
                            cells.append(cell)
                    out.append((cells, bound))
                return pd.DataFrame(out, columns=["cells", "bound"])

            return next_cells("vector")

        asked = stored(waiting.withColumn("visit", visits(seen, step)), "visits")
        each = asked.select("anchor", "label", "vector", "wants", F.explode("visit.cells").alias("cell"))
        # Cells that many anchors visit are compared with some of them at a time.
        crowds = stored(each.groupBy("cell").agg(F.ceil(F.count("*") / _ANCHORS).cast("int").alias("crowds")), "crowds")
        each = each.join(F.broadcast(crowds), "cell").join(sizes, "cell")
        each = each.withColumn("crowd", F.pmod(F.xxhash64("anchor"), "crowds").cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        each = each.select("cell", "block", "crowd", "anchor", "label", "vector", "wants")
        copies = crowds.select("cell", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"))
        here = placed.join(F.broadcast(copies), "cell").select("cell", "block", "crowd", "id", "label", "vector")

        def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(rows) and len(asking):
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                scores = products(np.stack(asking["vector"]), np.stack(rows["vector"]))
                for anchor, label, wants, score in zip(asking["anchor"], asking["label"], asking["wants"], scores):
                    fits = ((labels == label) == same_label) & (ids != anchor)
                    for want in wants:
                        at = np.flatnonzero(fits & (score <= want["high"]) & (score >= want["low"]))
                        if len(at) > most:
                            at = at[score[at] >= np.partition(score[at], -most)[-most]]
                        best = at[np.lexsort((ids[at], -score[at]))[:most]]
                        out += [(anchor, want["want"], ids[k], score[k]) for k in best]
            return pd.DataFrame(out, columns=["anchor", "want", "id", "score"])

        place = ["cell", "block", "crowd"]
        new = here.groupBy(place).cogroup(each.groupBy(place)).applyInPandas(compare, "anchor long, want long, id long, score long")
        new = new if found is None else new.union(found.drop("rank"))
        order = Window.partitionBy("anchor", "want").orderBy(F.desc("score"), "id")
        found = stored(new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "found")

        full = found.where(F.col("rank") == most).groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("want", "score"))).alias("worst"))
        left = asked.join(full, "anchor", "left")
        # A want is settled when no further cell can hold a better row, or any in its window.
        is_open = "filter(wants, w -> w.low <= visit.bound and coalesce(worst[w.want] <= visit.bound, true))"
        waiting = left.withColumn("wants", F.expr(is_open)).where("size(wants) > 0 and visit.bound > double('-infinity')")
        waiting = stored(waiting.select("anchor", "label", "vector", "wants"), "anchors")
        seen, step = seen + step, 3 * (seen + step)
    if found is None:
        return anchors.sparkSession.createDataFrame([], "anchor long, want long, id long, score long, rank int")
    return found


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, sample_rows: int = 16384, rows_per_cell: int = 500
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` have an integer id ``vec_id``, a ``label`` and an ``embedding`` of
    whole numbers; a score is an inner product. An anchor's positives are the
    best other rows of its label. Each positive's hard negatives are the best
    rows of another label that score at most as high as it and at least
    ``least_percent`` of that. ``anchors`` (vec_id) name rows. Ties go to the
    smaller id, which must be unique. Rows with a null label, vector or component,
    or a length other than the table's usual one, take no part; an empty table
    gives an empty result, and other columns are ignored.
    """
    whole = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label"), F.col("embedding").cast("array<long>").alias("vector"))
    whole = stored(whole.where("label is not null and vector is not null and forall(vector, x -> x is not null)"), "vectors")
    usual = whole.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    whole = whole.where(F.size("vector") == usual["size"])
    index, placed = build_index(whole, sample_rows, rows_per_cell)
    asking = anchors.select(F.col("vec_id").alias("anchor")).distinct().join(whole.withColumnRenamed("id", "anchor"), "anchor")
    asking = stored(asking, "asking")
    anything = F.expr(f"cast(array(struct(0L, {2**63 - 1}L, {-(2**63) + 1}L)) as {_WANTS})")
    found = best_in_windows(asking.withColumn("wants", anything), index, placed, True, positives)
    # The least whole score that reaches the percentage; below zero no score does both.
    window = F.struct(F.col("id").alias("want"), F.col("score").alias("high"), F.expr(f"(score * {least_percent} + 99) div 100").alias("low"))
    wants = found.where("score >= 0").groupBy("anchor").agg(F.collect_list(window).cast(_WANTS).alias("wants"))
    negative = best_in_windows(asking.join(wants, "anchor"), index, placed, False, negatives)
    out = negative.join(found.select("anchor", F.col("id").alias("want"), F.col("score").alias("positive_score")), ["anchor", "want"])
    return out.select(
        F.col("anchor").alias("anchor_id"), F.col("want").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
