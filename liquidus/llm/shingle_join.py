"""Groups of near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two texts that are similar enough share one of the rarest shingles of each, so
documents meet in tiles, one for each such shingle. Within a tile only sizes
that can reach the similarity are compared, and first by bitmaps: the bits in
which two hashed sets differ bound their overlap from above. Pairs that pass
are decided on the sorted shingle arrays.

A tile of similar documents has far more links than are needed to connect it.
So documents are first held against the tile's leader, then against the most
similar document of another group, and only the pairs still unconnected after
that are all compared. No link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.components import connected_components
from liquidus.llm.set_links import beside, bitmap, close_pairs, confirmed_links, most_common, similar
from liquidus.llm.shingles import shingle_set
from liquidus.llm.tables import stored, texts_of

_FREQUENCY_BITS = 18
_BLOCK = 400
_SMALL_TILE = 16


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes & np.uint64((1 << bits) - 1)).astype(np.int64)


def shingle_frequencies(documents: DataFrame, words: int) -> np.ndarray:
    """How many document shingles fall into each hash slot, over the whole corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for batch in batches:
            sets = [_slots(shingle_set(text, words), _FREQUENCY_BITS) for text in batch["text"]]
            seen += np.bincount(np.concatenate([*sets, np.zeros(0, np.int64)]), minlength=len(seen))
        slot = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": slot, "n": seen[slot]})

    counts = texts_of(documents).select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros(1 << _FREQUENCY_BITS, np.int64)
    out[counts["slot"].to_numpy(np.int64)] = counts["n"]
    return out


def _described(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two signature words, the rarest shingles and the bitmap of each document."""
    frequencies = documents.sparkSession.sparkContext.broadcast(shingle_frequencies(documents, words))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, words)
                n = len(found)
                rare = np.lexsort((found, frequencies.value[_slots(found, _FREQUENCY_BITS)]))[: n - -(-percent * n // 100) + 1]
                mixed = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
                signature = found.sum(dtype=np.uint64), (mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64)
                rows.append((doc_id, n, *(int(x.astype(np.int64)) for x in signature), found[rare].view(np.int64), bitmap(found).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "rare", "bitmap"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents).mapInPandas(
        each, f"doc_id {id_type}, n_shingles long, sum_a long, sum_b long, rare array<long>, bitmap binary"
    )


def _links(pairs: DataFrame, documents: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """root_a and root_b of the pairs (a, b) whose similarity reaches ``percent``, decided on the whole shingle sets.

    The pairs' sizes must allow that similarity.
    """

    @F.pandas_udf("boolean")
    def may_link(n_a: pd.Series, bits_a: pd.Series, n_b: pd.Series, bits_b: pd.Series) -> pd.Series:
        found = [
            similar(most_common(np.frombuffer(x, np.uint64), n, np.frombuffer(y, np.uint64)[None], np.array([m])), n, m, percent)[0]
            for n, x, m, y in zip(n_a, bits_a, n_b, bits_b)
        ]
        return pd.Series(found, dtype=bool)

    passing = beside(described, ["n_shingles", "bitmap"], pairs).where(may_link("n_shingles_a", "bitmap_a", "n_shingles_b", "bitmap_b"))
    passing = stored(passing.select(*pairs.columns).distinct(), "pairs")
    return confirmed_links(passing, documents, words, percent)


def _regrouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the roots that their roots have in ``groups`` (node, root)."""
    groups = groups.select(F.col("node").alias("root"), F.col("root").alias("above"))
    return rows.join(groups, "root", "left").withColumn("root", F.coalesce("above", "root")).drop("above")


def _mixed(tiles: DataFrame) -> DataFrame:
    """The tiles (shingle, doc_id, n_shingles, root) that still hold several groups, with their size."""
    tiles = stored(tiles, "tiles")
    mixed = tiles.groupBy("shingle").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stored(tiles.join(mixed.select("shingle", "size"), "shingle"), "mixed")


def _near(size_a: str, size_b: str, percent: int) -> str:
    """SQL for sizes that allow a similarity of ``percent``."""
    return f"100 * least({size_a}, {size_b}) >= {percent} * greatest({size_a}, {size_b})"


def _pairs_between_groups(rows: DataFrame, described: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b, root_a, root_b) of mixed tiles with sizes that allow a link, and in large tiles bitmaps.

    With ``nearest``, the most similar document of another group for each one in some large tiles.
    """
    if nearest:
        # Close documents share most tiles, so a few of each document's, picked alike for all, bring them together.
        order = Window.partitionBy("doc_id").orderBy(F.xxhash64("shingle"), "shingle")
        rows = rows.where(f"size > {_SMALL_TILE}").withColumn("turn", F.row_number().over(order)).where("turn <= 4").drop("turn")
    few = rows.where(f"size <= {_SMALL_TILE}")
    rows = rows.where(f"size > {_SMALL_TILE}").join(described.select("doc_id", "bitmap"), "doc_id")
    # A large tile is cut into blocks; each two of them, and each with itself, meet in one place.
    blocks = F.ceil(F.col("size") / _BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumn("place", F.concat_ws("-", "shingle", F.least("block", "other"), F.greatest("block", "other")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _and_end(batches):
            whole = batch if rest is None else rest if batch is None else pd.concat((rest, batch), ignore_index=True)
            if whole is None or whole.empty:
                continue
            place = whole["place"].to_numpy()
            edges = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1), len(place)]
            last = len(edges) - 1 if batch is None else len(edges) - 2  # the last place may go on in the next batch
            found = [x for i, k in zip(edges[:last], edges[1:]) if k - i > 1 for x in close_pairs(whole.iloc[i:k], percent, nearest)]
            rest = whole.iloc[edges[last] :]
            yield pd.DataFrame(found, columns=["a", "b", "root_a", "root_b", "bound"])

    id_type = described.schema["doc_id"].dataType.simpleString()
    rows = rows.select("place", "doc_id", "root", "n_shingles", "block", "bitmap").repartition("place").sortWithinPartitions("place")
    pairs = rows.mapInPandas(compare, f"a {id_type}, b {id_type}, root_a {id_type}, root_b {id_type}, bound double")
    if nearest:
        best = pairs.groupBy("a").agg(F.max(F.struct("bound", "b", "root_a", "root_b")).alias("best"))
        return best.select("a", "best.b", "best.root_a", "best.root_b")
    # Most tiles hold a few documents with one common passage, and many tiles the same ones: each set of members gives its pairs once.
    members = few.groupBy("shingle").agg(F.array_sort(F.collect_list(F.struct("doc_id", "root", "n_shingles"))).alias("members"))
    members = members.select("members").distinct().withColumn("at", F.explode(F.sequence(F.lit(1), F.size("members") - 1)))
    each = members.select(F.col("members")[F.col("at") - 1].alias("x"), F.explode(F.slice("members", F.col("at") + 1, _SMALL_TILE)).alias("y"))
    each = each.where("x.root != y.root").where(_near("x.n_shingles", "y.n_shingles", percent))
    small = each.select("x.doc_id", "y.doc_id", "x.root", "y.root")
    return pairs.drop("bound").union(small).distinct()


def _and_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A document's set holds its distinct runs of ``words`` words (A-Z read as
    a-z); a shorter text is one run. Documents link when the common shingles are
    at least ``percent`` per cent of the union; component_id is the smallest
    doc_id reachable by links. Null and blank texts have no shingles and are
    alone. Repeated rows keep their number; other columns are ignored.
    """
    described = stored(_described(documents, words, percent), "described")
    full = described.where("n_shingles > 0")
    alike = ["n_shingles", "sum_a", "sum_b"]
    # Stored, so that Spark can split the join for a text with very many copies.
    first = stored(full.groupBy(alike).agg(F.min("doc_id").alias("a")), "first")
    copies = stored(full.join(first, alike).where("a != doc_id").select("a", F.col("doc_id").alias("b")), "copies")

    # From here on, one document stands for its copies.
    single = full.join(first.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    each = single.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.min(F.struct("doc_id", "n_shingles")).alias("leader"), F.max("doc_id").alias("last"))
    leaders = stored(shared.where("leader.doc_id != last").select("shingle", "leader"), "leaders")
    tiles = stored(each.join(leaders, "shingle"), "tiles")

    to_leader = tiles.where("doc_id != leader.doc_id").where(_near("n_shingles", "leader.n_shingles", percent))
    to_leader = to_leader.groupBy("doc_id", F.col("leader.doc_id").alias("leader")).count()
    to_leader = to_leader.groupBy(F.col("doc_id").alias("b")).agg(F.max_by("leader", F.struct("count", "leader")).alias("a"))
    to_leader = to_leader.select("a", "b", F.col("a").alias("root_a"), F.col("b").alias("root_b"))
    groups = connected_components(copies.union(_links(to_leader, documents, described, words, percent)))
    out = _regrouped(described.select("doc_id", "n_shingles", F.col("doc_id").alias("root")), groups)
    tiles = tiles.select("shingle", "doc_id", "n_shingles", F.col("doc_id").alias("root"))
    for nearest in (True, False):
        # Later links join whole groups, so only the groups' roots are linked.
        tiles = _mixed(_regrouped(tiles.drop("size"), groups))
        links = _links(_pairs_between_groups(tiles, described, percent, nearest), documents, described, words, percent)
        groups = connected_components(links.toDF("a", "b"))
        out = _regrouped(out, groups)
    return out.select("doc_id", "n_shingles", F.col("root").alias("component_id"))
