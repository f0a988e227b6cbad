"""Token counts under a unigram or a BPE vocabulary.

Unigram counts need no tokens: an Aho-Corasick automaton lists every vocabulary piece that occurs in a word;
dynamic programming carries the best score and its piece count to each
position. Ties follow the ``tokenizers`` library: the way that is found first,
so the one with the longest last piece, stays. White space is written as "▁"
and each word is segmented alone.

The scores of a BPE model say in which order pieces merge, not how likely they
are, so its words are merged by the model's own library, each distinct word once.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from liquidus.llm.tables import texts_of

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 800_000
_SPACED_WORD = re.compile(" +[^ ]*")


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file; only a unigram model's scores suit ``UnigramCounter``."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Counts the pieces of the best segmentation; unknown characters count one token per UTF-8 byte."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, which must not be empty."""
        best: list[tuple[float, int]] = [(0.0, 0)]  # score and pieces of the best way to each position
        leading: tuple[float, int] | None = None
        single = False

        def close() -> None:
            nonlocal leading, single
            if not single:
                score, count = best[-1]
                if leading is None or score + self.unknown > leading[0]:
                    leading = (score + self.unknown, count + len(word[len(best) - 1].encode("utf-8", "surrogatepass")))
            best.append(leading)
            leading, single = None, False

        for end, (length, gain) in self.pieces.iter(word):
            while len(best) <= end:
                close()
            score, count = best[end + 1 - length]
            if leading is None or score + gain > leading[0]:
                leading = (score + gain, count + 1)
            single = single or length == 1
        while len(best) <= len(word):
            close()
        return best[-1][1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        seen, total = self.seen, 0
        for word in text.replace(SPACE, " ").removeprefix(" ").split(" "):
            found = seen.get(word)
            if found is None:
                found = self.count_word(SPACE + word)
                if len(word) <= 64:
                    if len(seen) >= _CACHED_WORDS:
                        seen.clear()
                    seen[word] = found
            total += found
        return total


class MergeCounter:
    """Counts the pieces that a sentencepiece BPE model makes of a text.

    For models that keep texts as they are, put a blank before them and have no
    piece with a blank behind another character, so that words with the blanks
    before them can be merged alone.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.seen: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        seen, total = self.seen, 0
        for word in _SPACED_WORD.findall(" " + text.replace(SPACE, " ")):
            found = seen.get(word)
            if found is None:
                found = len(self.model.encode(word[1:])) or 1  # the model adds the first blank, but not to nothing
                if len(word) <= 64:
                    if len(seen) >= _CACHED_WORDS:
                        seen.clear()
                    seen[word] = found
            total += found
        return total


_counters: dict[int, UnigramCounter | MergeCounter] = {}


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]] | bytes) -> DataFrame:
    """One row per document: doc_id and n_tokens. Null and empty texts have none; repeated rows are counted each.

    ``vocabulary`` holds unigram pieces with their scores, or the content of a BPE model file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pickle.dumps(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(shared.value)
        if key not in _counters:  # a worker serves many tasks
            _counters.clear()
            given = pickle.loads(shared.value)
            _counters[key] = MergeCounter(given) if isinstance(given, bytes) else UnigramCounter(given)
        counter = _counters[key]
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter.count(x) for x in batch["text"]]})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents).mapInPandas(count, f"doc_id {id_type}, n_tokens long")
