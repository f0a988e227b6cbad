"""Nearest neighbours by cosine, through partitions learnt from a neighbour graph.

The neighbour graph of a bounded sample is cut into equal parts that keep
neighbours together. A small classifier learns to tell a vector's part. It
assigns every row to its most probable part and sends each query to the several
most probable ones, where exact cosines rank the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.tables import stored

_BLOCK = 4000


@dataclass(frozen=True)
class PartitionModel:
    """A linear classifier over unit vectors, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of each vector, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weights + self.bias), axis=1, kind="stable")[:, :n]


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """Positions of each vector's ``k`` nearest others."""
    k = min(k, len(unit) - 1)
    out = np.empty((len(unit), k), np.int64)
    for at in range(0, len(unit), 512):
        near = unit[at : at + 512] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        out[at : at + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node: equal in size up to a tenth, and with few edges between parts.

    Halving along the widest direction gives the start; then nodes move to the
    part of most of their neighbours, the surest first, while it has room.
    """
    label = np.zeros(len(unit), np.int64)
    stack, made = [(np.arange(len(unit)), parts)], 0
    while stack:
        nodes, share = stack.pop()
        if share == 1:
            label[nodes] = made
            made += 1
            continue
        centred = unit[nodes] - unit[nodes].mean(0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = nodes[np.argsort(centred @ widest, kind="stable")]
        cut = len(order) * (share // 2) // share
        stack += [(order[cut:], share - share // 2), (order[:cut], share // 2)]
    room = -(-11 * len(unit) // (10 * parts))
    source = np.repeat(np.arange(len(unit)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts), np.int32)
        np.add.at(votes, (source, label[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), label[source]), 1)
        wish = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(unit)), label]
        size = np.bincount(label, minlength=parts)
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[wish[node]] < room:
                size[label[node]] -= 1
                size[wish[node]] += 1
                label[node] = wish[node]
    return label


def learn_partitions(sample: np.ndarray, parts: int, k: int = 10, coverage: float = 0.97) -> PartitionModel:
    """Fit the classifier to the sample's parts.

    ``visits`` is the least number of parts that hold ``coverage`` of the graph
    edges of a tenth of the sample, which the classifier isn't fitted to.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    parts = max(1, min(parts, len(unit) // 4))
    if parts == 1:
        return PartitionModel(np.zeros((sample.shape[1], 1)), np.zeros(1), 1)
    graph = neighbour_graph(unit, k)
    label = balanced_parts(unit, graph, parts)
    fitted = np.arange(len(unit)) % 10 != 0
    weights, bias = np.zeros((unit.shape[1], parts)), np.zeros(parts)
    target = np.eye(parts)[label[fitted]]
    push_w, push_b = weights, bias
    for step in range(300):
        z = unit[fitted] @ push_w + push_b
        z = np.exp(z - z.max(1, keepdims=True))
        error = (z / z.sum(1, keepdims=True) - target) / len(target)
        new_w, new_b = push_w - 4 * (unit[fitted].T @ error + 1e-6 * push_w), push_b - 4 * error.sum(0)
        pace = step / (step + 3)
        push_w, push_b = new_w + pace * (new_w - weights), new_b + pace * (new_b - bias)
        weights, bias = new_w, new_b
    model = PartitionModel(weights, bias, parts)
    ranked = model.ranked(unit, parts)
    at = np.flatnonzero(~fitted)
    place = np.argsort(ranked, axis=1)[at[:, None], ranked[graph[at], 0]]
    reached = np.cumsum(np.bincount(place.ravel(), minlength=parts)) / place.size
    return PartitionModel(weights, bias, int(np.searchsorted(reached, min(coverage, reached[-1]))) + 1)


def valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` of rows without null, not finite or only zero components, in the table's usual length."""
    finite = f"{vector} is not null and forall({vector}, x -> x is not null and abs(x) < double('infinity')) and exists({vector}, x -> x != 0)"
    good = rows.select(key, vector).where(finite)
    usual = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size(vector) == (usual["size"] if usual else 0))


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row and always in the same order of additions, so that equal vectors tie."""
    return (left * right).sum(1) / (np.sqrt((left * left).sum(1)) * np.sqrt((right * right).sum(1)))


def nearest(
    rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, sample_rows: int = 8192, rows_per_part: int = 2000
) -> DataFrame:
    """query_id, rank, ``key`` and score of the ``k`` nearest rows found for each query.

    ``queries`` are rows of the same table and don't find themselves. The index
    is learnt from up to ``sample_rows`` vectors and holds all rows. Vectors that
    are null, zero or hold null or non-finite components take no part. Equal
    vectors are searched once; ties go to the smaller ``key``. ``key`` must be
    unique; other columns are ignored.
    """
    spark = rows.sparkSession
    valid = stored(valid_vectors(rows, key, vector).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vectors")
    asked = stored(queries.select(F.col(key).alias("id")).join(valid, "id"), "queries")
    total = valid.count()
    sample = valid.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow().to_pandas()["vector"]
    # More parts than this would leave too few sampled vectors in each to learn from.
    parts = min(max(1, total // rows_per_part), sample_rows // 32)
    model = spark.sparkContext.broadcast(learn_partitions(np.stack(sample), parts) if total else PartitionModel(np.zeros((0, 1)), np.zeros(1), 1))

    # Only the first rows of equal vectors can be among the nearest; one more, as a query leaves itself out.
    copies = Window.partitionBy("vector").orderBy("id")
    some = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)

    def route(n: int):
        @F.pandas_udf("array<int>")
        def parts_of(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(model.value.ranked(np.stack(vectors), n).astype(np.int32))) if len(vectors) else pd.Series([], dtype=object)

        return parts_of("vector")

    placed = stored(some.select("id", "vector", F.get(route(1), F.lit(0)).alias("part")), "index")
    blocks = F.broadcast(stored(placed.groupBy("part").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks")), "blocks"))  # one row a part
    cut = placed.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    vectors = asked.groupBy("vector").agg(F.min("id").alias("query"))
    sent = vectors.select("query", "vector", F.explode(route(model.value.visits)).alias("part"))
    sent = sent.join(blocks.select("part", F.col("blocks").alias("n")), "part")
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))

    def search(there: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(there) and len(here):
            data, ids = np.stack(there["vector"]), there["id"].to_numpy()
            unit = data / np.linalg.norm(data, axis=1, keepdims=True)
            for query, v in zip(here["query"], here["vector"]):
                rough = unit @ (v / np.linalg.norm(v))
                least = np.partition(rough, -(k + 1))[-(k + 1)] if len(rough) > k + 1 else -2
                near = np.flatnonzero(rough >= least - 1e-9)
                score = _cosines(data[near], np.broadcast_to(v, (len(near), len(v))))
                best = np.lexsort((ids[near], -score))[: k + 1]
                found.append(pd.DataFrame({"query": query, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})

    id_type = valid.schema["id"].dataType.simpleString()
    near = cut.groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInPandas(search, f"query {id_type}, id {id_type}, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    lists = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    out = asked.join(vectors, "vector").select(F.col("id").alias("query_id"), "query").join(lists, "query")
    out = out.select("query_id", F.posexplode(F.expr(f"slice(filter(near, x -> x.id != query_id), 1, {k})")).alias("at", "x"))
    return out.select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias(key), F.col("x.score").alias("score"))
