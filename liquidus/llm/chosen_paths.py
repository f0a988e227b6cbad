"""Near-duplicate documents by chosen paths: random trees in which similar documents go the same ways.

A document is described by the least hashes of its word shingles under many hash
functions; two documents agree in each with a probability equal to their Jaccard
similarity. A node of a tree picks one or two of these functions, and a document
moves on to the child named by its own value. So many are picked that a pair just
similar enough keeps, on average, one common child, while others soon part. Nodes
with few documents are compared exhaustively, larger ones branch again, and
independent trees are grown until the wanted share of pairs has met somewhere.

Bitmaps of the shingle sets bound the similarity of a pair from above, and
links are confirmed on the whole sets. As only groups are wanted,
documents are first held against one of their node, then against the most similar
of another group; what is still apart after that is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.components import connected_components
from liquidus.llm.set_links import bitmap, close_pairs, confirmed_links
from liquidus.llm.shingles import shingle_set
from liquidus.llm.tables import stored, texts_of

_FUNCTIONS = 64
_FIRST_DEPTH, _LAST_DEPTH = 2, 5
_SMALL_NODE = 50
_BLOCK = 400
_ODD = np.random.default_rng(7).integers(0, 1 << 63, _FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def least_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of least hashes for each set; the sets must not be empty."""
    flat = np.concatenate(sets)
    flat ^= flat >> np.uint64(32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    return np.stack([np.minimum.reduceat(flat * odd, starts) >> np.uint64(32) for odd in _ODD], axis=1).astype(np.uint32).view(np.int32)


def extra_share(percent: int) -> float:
    """How often a node picks a second function: a pair of this similarity then keeps one common child on average."""
    return min(1.0, 100 / percent - 1)


def trees_needed(percent: int, recall: float, depth: int = _LAST_DEPTH) -> int:
    """Trees after which a pair of this similarity has met at ``depth`` with probability ``recall``."""
    parted = 0.0
    for _ in range(depth):
        lost = 1 - percent / 100 * (1 - parted)  # one picked function loses the pair, here or further on
        parted = (1 - extra_share(percent)) * lost + extra_share(percent) * lost * lost
    return ceil(log(1 - recall) / log(parted)) if parted else 1


def _described(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two signature words, the least hashes (null without shingles) and the bitmap of each document."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            least: list[np.ndarray | None] = [None] * len(sets)
            for at in range(0, len(full), 100):
                for i, row in zip(full[at : at + 100], least_hashes([sets[i] for i in full[at : at + 100]])):
                    least[i] = row
            mixed = [(s ^ (s >> np.uint64(29))) * _ODD[0] for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "sum_a": [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                "sum_b": [int((m ^ (m >> np.uint64(31))).sum(dtype=np.uint64).astype(np.int64)) for m in mixed],
                "least": least,
                "bitmap": [bitmap(s).tobytes() for s in sets],
            })

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents).mapInPandas(each, f"doc_id {id_type}, n_shingles long, sum_a long, sum_b long, least array<int>, bitmap binary")


def _children(rows: DataFrame, percent: int) -> DataFrame:
    """The children (node, doc_id, least) that documents go to from their nodes."""
    first = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(_FUNCTIONS))
    second = F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(_FUNCTIONS - 1)), F.lit(_FUNCTIONS))
    both = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(10_000)) < round(10_000 * extra_share(percent))
    picked = rows.withColumn("picked", F.explode(F.when(both, F.array(first, second)).otherwise(F.array(first))))
    value = F.get("least", F.col("picked").cast("int"))
    return picked.select(F.xxhash64("node", "picked", value).alias("node"), "doc_id", "least")


def _leaves(single: DataFrame, percent: int, recall: float) -> DataFrame:
    """(node, doc_id, size, leader) for nodes of several documents, small ones and those of the last depth."""
    trees = F.sequence(F.lit(0).cast("long"), F.lit(trees_needed(percent, recall) - 1).cast("long"))
    rows = single.select(F.explode(trees).alias("node"), "doc_id", "least")
    for _ in range(_FIRST_DEPTH):
        rows = _children(rows, percent)
    leaves = None
    for depth in range(_FIRST_DEPTH, _LAST_DEPTH + 1):
        nodes = stored(rows.select("node", "doc_id"), "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("leader")).where("size > 1")
        nodes = stored(nodes.join(stored(sizes, "node_sizes"), "node"), "shared_nodes")
        ends = nodes if depth == _LAST_DEPTH else nodes.where(F.col("size") <= _SMALL_NODE)
        leaves = ends if leaves is None else leaves.union(ends)
        large = nodes.where(F.col("size") > _SMALL_NODE)
        if depth == _LAST_DEPTH or large.isEmpty():
            break
        rows = _children(large.select("node", "doc_id").join(single.select("doc_id", "least"), "doc_id"), percent)
    return leaves


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of rows with one ``key``, from batches sorted by it."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
        values = rows[key].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1)]
        yield from (rows.iloc[i:k] for i, k in zip(edges, edges[1:]))
        rest = rows.iloc[edges[-1] :]  # the last group may go on in the next batch
    if rest is not None:
        yield rest


def _pairs_between_groups(leaves: DataFrame, described: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b, root_a, root_b) that share a leaf and may link two groups."""
    if nearest:
        # Close documents share most leaves, so a few of each document's, picked alike for all, bring them together.
        order = Window.partitionBy("doc_id").orderBy(F.xxhash64("node"), "node")
        leaves = leaves.withColumn("turn", F.row_number().over(order)).where("turn <= 3").drop("turn")
    # A large leaf is cut into blocks; each two of them, and each with itself, meet in one place.
    blocks = F.ceil(F.col("size") / _BLOCK)
    rows = leaves.join(described.select("doc_id", "n_shingles", "bitmap"), "doc_id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    place = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.select(place.alias("place"), "doc_id", "root", "n_shingles", "block", "bitmap")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for group in _whole_groups(batches, "place"):
            found += close_pairs(group, percent, nearest)
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b", "root_a", "root_b", "bound"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b", "root_a", "root_b", "bound"])

    t = described.schema["doc_id"].dataType.simpleString()
    pairs = rows.repartition("place").sortWithinPartitions("place").mapInPandas(compare, f"a {t}, b {t}, root_a {t}, root_b {t}, bound double")
    if nearest:
        best = pairs.groupBy("a").agg(F.max(F.struct("bound", "b", "root_a", "root_b")).alias("best"))
        return best.select("a", "best.b", "best.root_a", "best.root_b")
    return pairs.drop("bound").distinct()


def _regrouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the roots that their roots have in ``groups`` (node, root)."""
    above = groups.select(F.col("node").alias("root"), F.col("root").alias("above"))
    return rows.join(above, "root", "left").withColumn("root", F.coalesce("above", "root")).drop("above")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A document's set holds its distinct runs of ``words`` words (A-Z read as
    a-z); a shorter text is one run. Documents link when the common shingles are
    at least ``percent`` per cent of the union, and component_id is the smallest
    doc_id reachable by links. A pair that is just similar enough is found with a
    probability of at least ``recall``; equal sets always are. Null and blank
    texts have no shingles and are alone. Repeated rows keep their number; other
    columns are ignored.
    """
    described = stored(_described(documents, words), "described")
    full = described.where("n_shingles > 0")
    alike = ["n_shingles", "sum_a", "sum_b"]
    # Stored, so that Spark can split the join for a text with very many copies.
    first = stored(full.groupBy(alike).agg(F.min("doc_id").alias("a")), "first")
    copies = stored(full.join(first, alike).where("a != doc_id").select("a", F.col("doc_id").alias("b")), "copies")

    # From here on, one document stands for its copies.
    single = stored(full.join(first.select(F.col("a").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "single")
    leaves = stored(_leaves(single, percent, recall), "leaves")
    to_leader = leaves.where("doc_id != leader").groupBy("doc_id", "leader").agg(F.count("*").alias("n"))
    to_leader = to_leader.groupBy(F.col("doc_id").alias("b")).agg(F.max_by("leader", F.struct("n", "leader")).alias("a"))
    to_leader = stored(to_leader.select("a", "b", F.col("a").alias("root_a"), F.col("b").alias("root_b")), "to_leader")
    groups = connected_components(stored(copies.union(confirmed_links(to_leader, documents, words, percent)), "links"))
    out = _regrouped(described.select("doc_id", "n_shingles", F.col("doc_id").alias("root")), groups)
    leaves = leaves.select("node", "doc_id", F.col("doc_id").alias("root"))
    for nearest in (True, False):
        # Later links join whole groups, so only the groups' roots are linked.
        leaves = stored(_regrouped(leaves, groups), "regrouped")
        mixed = leaves.groupBy("node").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        leaves = stored(leaves.join(stored(mixed.select("node", "size"), "mixed"), "node"), "mixed_leaves")
        pairs = stored(_pairs_between_groups(leaves, single, percent, nearest), "pairs")
        groups = connected_components(confirmed_links(pairs, documents, words, percent).toDF("a", "b"))
        leaves = leaves.drop("size")
        out = _regrouped(out, groups)
    return out.select("doc_id", "n_shingles", F.col("root").alias("component_id"))
