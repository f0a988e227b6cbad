"""Exact decisions on pairs of documents by their whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquidus.llm.shingles import shingle_set
from liquidus.llm.tables import stored, texts_of

_FILTER_BITS = 24


def similar(common: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (n_left + n_right - common)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """A set's hashed bitmap of four to eight bits for each shingle, a power of two of 64-bit words."""
    words = 1 << max(0, (len(hashes) * 4 - 1).bit_length() - 6)
    bits = np.zeros(words * 64, np.uint8)
    bits[((hashes >> np.uint64(20)) % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def most_common(left: np.ndarray, n_left: int, right: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Upper bound on the shingles that a set shares with each row of ``right``, from their bitmaps."""
    while len(left) > right.shape[1]:
        left = left.reshape(2, -1)[0] | left.reshape(2, -1)[1]
    while len(left) < right.shape[1]:
        right = right[:, : right.shape[1] // 2] | right[:, right.shape[1] // 2 :]
    return (n_left + n_right - np.bitwise_count(left ^ right).sum(1, dtype=np.int64)) // 2


def close_pairs(rows: pd.DataFrame, percent: int, nearest: bool) -> Iterator[tuple]:
    """(a, b, root_a, root_b, bound) for documents that meet in one place and may link two groups; with ``nearest`` only the best for each a.

    Rows come by block; two different blocks are compared with each other only.
    """
    rows = rows.sort_values("n_shingles", kind="stable")
    n, root, ids = rows["n_shingles"].to_numpy(), rows["root"].to_numpy(), rows["doc_id"].to_numpy()
    block = rows["block"].to_numpy()
    bits = [np.frombuffer(x, np.uint64) for x in rows["bitmap"]]
    apart = block.min() != block.max()
    reach = np.searchsorted(n, 100 * n // percent, "right")
    for i in range(len(n)):
        others = np.arange(i + 1, reach[i])
        others = others[(root[others] != root[i]) & (~apart | (block[others] != block[i]))]
        best = None
        for width in {len(bits[j]) for j in others}:
            some = np.array([j for j in others if len(bits[j]) == width])
            common = most_common(bits[i], n[i], np.stack([bits[j] for j in some]), n[some])
            for j, c in zip(some, common):
                if similar(c, n[i], n[j], percent):
                    found = ids[i], ids[j], root[i], root[j], float(c / (n[i] + n[j] - c))
                    if not nearest:
                        yield found
                    elif best is None or found[-1] > best[-1]:
                        best = found
        if best:
            yield best


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << _FILTER_BITS))


def _possible(values: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that no value of the one column fails and most others do; it takes 2 MB whatever the number of values."""
    name = values.columns[0]
    words = values.select(_slot(name).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow().to_pandas()
    table = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"]
    shared = values.sparkSession.sparkContext.broadcast(table)
    return lambda slots: (shared.value[slots >> 6] >> (slots & 63)) & 1 == 1


def beside(rows: DataFrame, columns: list[str], pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns that ``rows`` hold for either doc_id, ending in _a and _b."""
    for end in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs


def _shingle_sets(documents: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """doc_id and set of all documents in ``pairs`` (a, b), and of a few others.

    One Python worker for each task both leaves documents out and hashes the rest; a second would take as much memory again.
    """
    needed = _possible(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[needed(batch["slot"].to_numpy(np.int64))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set": [shingle_set(x, words).tobytes() for x in batch["text"]]})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents).withColumn("slot", _slot("doc_id")).mapInPandas(sets, f"doc_id {id_type}, set binary")


def confirmed_links(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """root_a and root_b of the pairs (a, b) whose similarity reaches ``percent``. ``pairs`` must be a stored table."""

    @F.pandas_udf("boolean")
    def linked(set_a: pd.Series, set_b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(set_a, set_b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate((x, y)))
            found.append(bool(similar((both[1:] == both[:-1]).sum(), len(x), len(y), percent)))
        return pd.Series(found, dtype=bool)

    arrays = stored(_shingle_sets(documents, pairs, words), "shingles")
    return stored(beside(arrays, ["set"], pairs).where(linked("set_a", "set_b")).select("root_a", "root_b"), "links")
