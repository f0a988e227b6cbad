"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the packing, and there are
at most ``capacity`` lengths, so the search runs on that histogram whatever the
size of the corpus. It is bin completion: take the largest remaining piece,
list the undominated ways to fill up its sequence, try the fullest first, and
go back while the waste so far still allows fewer sequences than the best
packing known. The pieces are then dealt to the planned places by their rank
among the pieces of their length.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liquidus.llm.tables import stored, texts_of

Filling = tuple[int, ...]
_CACHED_WORDS = 1_000_000
_PLAIN = "a-z\u00df-\u00f6\u00f8-\u00ff"  # lower-case Latin letters that normalisation leaves alone


class WordTokenizer:
    """Token ids of whole batches of texts, looked up word by word.

    For tokenizers that ignore the case of A-Z, never join text across blanks
    and line ends, part a letter or digit from a full stop or comma, and mark
    the last id of each word with ``</w>``. Arrow
    finds a batch's different words and which of them are known, so Python only
    handles new ones. The cache keeps words and ids in flat arrays, about 30
    bytes a word, and starts anew beyond ``_CACHED_WORDS``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a word
        for token, number in self.tokenizer.get_vocab().items():
            self.closing[number] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.known, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the cache, new ones included."""
        if len(self.words) > _CACHED_WORDS:
            self._forget()
        number = pc.index_in(words, value_set=self.words)
        new = words.filter(number.is_null())
        if not len(new):
            return number.to_numpy()
        # Words of plain letters are one piece of text to the tokenizer, so many can go in one call.
        plain = pc.match_substring_regex(new, f"^[{_PLAIN}]+$")
        letters, others = new.filter(plain), new.filter(pc.invert(plain))
        joined = [" ".join(letters[i : i + 1000].to_pylist()) for i in range(0, len(letters), 1000)]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast([*joined, *others.to_pylist()], add_special_tokens=False)]
        size = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter(chain.from_iterable(ids), "<u4", size.sum())
        ends = np.concatenate((np.flatnonzero(self.closing[flat[: size[: len(joined)].sum()]]) + 1, np.cumsum(size)[len(joined) :]))
        self.known, self.ends = np.concatenate((self.known, flat)), np.concatenate((self.ends, self.ends[-1] + ends))
        self.words = pa.concat_arrays([self.words, letters, others])
        return pc.index_in(words, value_set=self.words).to_numpy()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and where each text's begin, with the end of the last."""
        plain = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        plain = pc.if_else(pc.match_substring(plain, "<|"), plain, pc.ascii_lower(plain))  # special tokens mind their case
        words = pc.split_pattern(pc.replace_substring_regex(plain, f"([0-9{_PLAIN}])([.,]) ", r"\1 \2 "), " ")
        numbered = words.flatten().dictionary_encode()
        number = self._numbers(numbered.dictionary)[numbered.indices.to_numpy()]
        size = np.diff(self.ends)[number]
        ends = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(self.ends[number] - ends[:-1], size) + np.arange(ends[-1])
        return self.known[at], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document cut to ``capacity`` ids.

    ``end_id`` follows the ids of each document, so a null or empty text is one
    piece of length 1. Only documents longer than ``capacity`` are cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer, end = _tokenizers[tokenizer_path], np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, starts = tokenizer.ids(pc.fill_null(batch["text"], ""))
            row, piece, length, digest = [], [], [], []
            for k, (first, last) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                whole = ids[first:last].tobytes() + end
                for at in range(0, len(whole), 4 * capacity):
                    part = whole[at : at + 4 * capacity]
                    row.append(k)
                    piece.append(at // (4 * capacity))
                    length.append(len(part) // 4)
                    digest.append(crc32(part))
            columns = [pa.array(piece, pa.int32()), pa.array([p * capacity for p in piece], pa.int64()), pa.array(length, pa.int64()), pa.array(digest, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents).mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def fillings(lengths: list[int], left: dict[int, int], room: int, most: int) -> list[Filling]:
    """Undominated sets of the given lengths (ascending) that fit into ``room``, fullest first.

    A set is dominated if one larger piece could replace some of its pieces:
    the pieces set free are never harder to place. The search goes from large
    pieces to small ones and ends after ``most`` sets or one without waste.
    """
    found: list[tuple[int, int, Filling]] = []
    tried = 0

    def dominated(chosen: Filling, slack: int) -> bool:
        for k in range(1, min(len(chosen), 3) + 1):
            for part in set(combinations(chosen, k)):
                size = sum(part)
                i = bisect_right(lengths, size + slack) - 1
                if i >= 0 and lengths[i] > size - (k > 1) and left[lengths[i]] > chosen.count(lengths[i]):
                    return True
        return False

    def extend(chosen: Filling, room: int, top: int) -> bool:
        """True when the search can end."""
        nonlocal tried
        i = bisect_right(lengths, min(room, top)) - 1
        while i >= 0 and left[lengths[i]] <= chosen.count(lengths[i]):
            i -= 1
        if i < 0:
            tried += 1
            if not room or not dominated(chosen, room):
                found.append((room, len(chosen), chosen))
            return not room or len(found) >= most or tried >= 8 * most
        for j in range(i, -1, -1):
            size = lengths[j]
            if left[size] > chosen.count(size):
                # Where one more piece closes the gap, it is taken at once.
                rest = room - size
                if rest and rest <= size and left.get(rest, 0) > chosen.count(rest) + (rest == size):
                    found.append((0, len(chosen) + 2, (*chosen, size, rest)))
                    return True
                if extend((*chosen, size), rest, size):
                    return True
        return False

    extend((), room, room)
    return [chosen for _, _, chosen in sorted(found)] or [()]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """(times, lengths): each sequence starts with the longest piece left and takes the longest that still fits."""
    left, plan = dict(counts), []
    while left:
        filling: list[int] = []
        lengths = sorted(left)
        room = capacity
        while (i := bisect_right(lengths, room)) > 0:
            size = lengths[i - 1]
            if left[size] > filling.count(size):
                filling.append(size)
                room -= size
            else:
                lengths.pop(i - 1)
        times = min(left[size] // filling.count(size) for size in filling)
        plan.append((times, tuple(filling)))
        for size in filling:
            left[size] -= times
        left = {size: n for size, n in left.items() if n}
    return plan


def plan_sequences(counts: dict[int, int], capacity: int, most_steps: int = 20_000, branching_pieces: int = 200) -> list[tuple[int, Filling]]:
    """(times, lengths) of the sequences that hold ``counts`` pieces of each length.

    While more than ``branching_pieces`` pieces are left, a filling is used as
    often as the counts allow. The last ones are placed one sequence at a time
    and with returns to earlier choices, until the packing reaches the least
    possible number of sequences or ``most_steps`` fillings were tried. The
    best-fit packing is what the search has to beat.
    """
    left = {size: n for size, n in counts.items() if n > 0}
    total = sum(size * n for size, n in left.items())
    least = max(-(-total // capacity), sum(n for size, n in left.items() if 2 * size > capacity))
    best = best_fit(left, capacity)
    fewest = sum(times for times, _ in best)
    if fewest <= least:
        return best
    plan: list[tuple[int, Filling]] = []
    open_choices: list[list[tuple[int, Filling]]] = []
    used, waste, steps = 0, 0, 0

    def take(times: int, filling: Filling, sign: int) -> None:
        nonlocal used, waste
        for size in filling:
            left[size] = left.get(size, 0) - sign * times
            if not left[size]:
                del left[size]
        used += sign * times
        waste += sign * times * (capacity - sum(filling))

    while True:
        if left and waste <= (fewest - 1) * capacity - total:
            lengths = sorted(left)
            largest = lengths[-1]
            alone = left[largest] == 1
            rest = left | {largest: left[largest] - 1}
            branching = sum(left.values()) <= branching_pieces
            choices = []
            for more in fillings(lengths[:-1] if alone else lengths, rest, capacity - largest, 12 if branching else 40)[: 12 if branching else 1]:
                filling = (largest, *more)
                times = 1 if branching else min(left[size] // filling.count(size) for size in filling)
                choices.append((times, filling))
            open_choices.append(choices[::-1])
        else:
            if not left and used < fewest:
                best, fewest = list(plan), used
            if fewest <= least or steps >= most_steps:
                return best
            open_choices.append([])
        while not open_choices[-1]:
            open_choices.pop()
            if not open_choices:
                return best
            take(*plan.pop(), -1)
        choice = open_choices[-1].pop()
        plan.append(choice)
        take(*choice, 1)
        steps += 1


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset: each sequence holds at most ``capacity`` ids without gaps.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and is read
    several times, so give a stored table. Repeated rows each get a place; an
    empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places: dict[int, list[tuple[int, int, int]]] = {size: [] for size in counts}  # first rank, first sequence, offset
    dealt, first = dict.fromkeys(counts, 0), 0
    for times, filling in plan_sequences(counts, capacity):
        offset = 0
        for size in filling:
            places[size].append((dealt[size], first, offset))
            dealt[size] += times
            offset += size
        first += times

    # Pieces are ranked in groups of a length and a hash, small enough for any task.
    per_group = max(1, sum(counts.values()) // 1000)
    groups = np.ones(capacity + 1, np.int64)
    for size, n in counts.items():
        groups[size] = -(-n // per_group)
    of_length = F.element_at(F.lit(groups.tolist()), F.col("length").cast("int") + 1)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), of_length))
    starts: dict[tuple[int, int], int] = {}
    running = dict.fromkeys(counts, 0)
    for r in sorted(grouped.groupBy("length", "_group").count().collect()):
        starts[r["length"], r["_group"]] = running[r["length"]]
        running[r["length"]] += r["count"]

    shared = pieces.sparkSession.sparkContext.broadcast((starts, {k: np.array(v, np.int64) for k, v in places.items()}))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, places = shared.value
        out = np.empty((len(length), 2), np.int64)
        for i, (size, g, r) in enumerate(zip(length, group, rank)):
            r += starts[size, g] - 1
            table = places[size]
            since, sequence, offset = table[np.searchsorted(table[:, 0], r, "right") - 1]
            out[i] = sequence + r - since, offset
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    placed = grouped.withColumn("_rank", rank).withColumn("_place", place("length", "_group", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``tokenized_pieces`` and ``pack``."""
    return pack(stored(tokenized_pieces(documents, tokenizer_path, capacity, end_id), "pieces"), capacity)
