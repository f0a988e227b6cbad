"""Quality scores learnt without labels, from heuristics that vote on each text.

Several simple labellers vote "low", "fine" or abstain. Expectation-maximisation
over the counts of vote patterns estimates how often each labeller gives each
vote for low and for fine documents. The resulting posterior is the soft label
on which a linear scorer over hashed word shapes is trained; the scorer also
judges documents on which the labellers say little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquidus.llm.linear import fit_logistic, sigmoid
from liquidus.llm.tables import texts_of

ABSTAIN, FINE, LOW = 0, 1, 2
SHAPE_BUCKETS = 1 << 12
DAMPING = 20
_CACHED_OUTLINES = 200_000
_RUN = re.compile(rb"(.)\1+")
_PLAIN = re.compile(rb"A?a*[.,;:?]?")
_outlines: dict[bytes, tuple[int, str]] = {}


def _outline_codes() -> np.ndarray:
    """For each character below U+3000: A upper case, a other letters, 0 digits, blank for white space, ASCII symbols as they are, else *."""
    kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else " " if c.isspace() else c if c < "\x7f" else "*" for c in map(chr, range(0x3000)))
    return np.frombuffer("".join(kinds).encode(), np.uint8)


_CODES = _outline_codes()


def outlines(text: str) -> list[bytes]:
    """The outline of each word; characters from U+3000 on count as letters."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(chars < len(_CODES), _CODES[np.minimum(chars, len(_CODES) - 1)], np.uint8(97)).tobytes().split()


def _hashed_shape(outline: bytes) -> tuple[int, str]:
    """Hash slot and kind of an outline with its runs shortened to two characters."""
    found = _outlines.get(outline)
    if found is None:
        if len(_outlines) >= _CACHED_OUTLINES:
            _outlines.clear()
        shape = _RUN.sub(rb"\1\1", outline)
        kind = "shout" if shape.startswith(b"AA") and b"a" not in shape else "plain" if _PLAIN.fullmatch(shape) else "odd"
        # Slot 0 is for repeated words.
        found = _outlines[outline] = (1 + crc32(shape) % (SHAPE_BUCKETS - 1), kind)
    return found


def votes_and_shapes(text: str | None) -> tuple[list[int], list[int], list[float]]:
    """The labellers' votes, and the shares of a text's words by hashed shape (slot 0: same as the word before)."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [LOW] * 5, [], []
    repeats = sum(map(eq, words, words[1:]))
    repeated = repeats / n
    kinds = {"shout": 0.0, "plain": 0.0, "odd": 0.0}
    damped = n + DAMPING  # a few words alone say little
    slots: dict[int, float] = {0: repeats / damped} if repeats else {}
    for outline, k in Counter(outlines(text)).items():
        slot, kind = _hashed_shape(outline)
        kinds[kind] += k / n
        slots[slot] = slots.get(slot, 0.0) + k / damped
    distinct = len(set(words)) / n
    short = n < 10
    votes = [
        LOW if repeated > 0.25 else ABSTAIN if short or repeated > 0.1 else FINE,
        LOW if kinds["shout"] > 0.4 else ABSTAIN if kinds["shout"] > 0.15 else FINE,
        LOW if kinds["odd"] > 0.35 else ABSTAIN if kinds["odd"] > 0.15 else FINE,
        LOW if kinds["plain"] < 0.6 else ABSTAIN if short or kinds["plain"] < 0.8 else FINE,
        LOW if n >= 30 and distinct < 0.15 * min(1.0, 300 / n) else ABSTAIN if short or distinct < 0.3 else FINE,
    ]
    return votes, list(slots), list(slots.values())


def describe(documents: DataFrame) -> DataFrame:
    """doc_id, votes, slots and shares of every document; one pass over the whole texts."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(map(votes_and_shapes, batch["text"]), columns=["votes", "slots", "shares"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "votes", "slots", "shares"]]

    return texts_of(documents).mapInPandas(each, f"doc_id {id_type}, votes array<int>, slots array<int>, shares array<double>")


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Posterior probability of "low" for each vote pattern, by expectation-maximisation.

    ``counts`` says how many documents show each pattern. The labellers are
    taken as independent given the class; each has its own rates of every vote.
    """
    votes = np.stack([patterns == v for v in (ABSTAIN, FINE, LOW)], axis=2).astype(float)
    low = np.where((patterns == LOW).any(1), 0.9, 0.05)
    for _ in range(steps):
        log = []
        for share in (low, 1 - low):
            mass = share * counts
            rates = np.einsum("p,plv->lv", mass, votes) + 0.1
            rates /= rates.sum(1, keepdims=True)
            log.append(np.log(mass.sum() + 1) + np.einsum("plv,lv->p", votes, np.log(rates)))
        low = sigmoid(log[0] - log[1])
    return low


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed word shapes; a positive sum speaks for quality."""

    weights: np.ndarray
    bias: float


def train(described: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Fit the scorer to posterior labels.

    The label model uses the vote counts of all documents. The scorer is fitted
    to at most ``sample_rows`` documents, in the order of their ids' hashes. An
    empty table gives a model that scores every text 0.5.
    """
    seen = described.groupBy("votes").count().toPandas()  # at most 3 ** 5 patterns
    if seen.empty:
        return QualityModel(np.zeros(SHAPE_BUCKETS), 0.0)
    low = label_model(np.stack(seen["votes"]), seen["count"].to_numpy(float))
    posterior = {tuple(v): p for v, p in zip(seen["votes"], low)}
    sample = described.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).toArrow().to_pandas()
    row = np.repeat(np.arange(len(sample)), sample["slots"].map(len))
    col = np.concatenate([np.asarray(x, np.int64) for x in sample["slots"]])
    value = np.concatenate([np.asarray(x, float) for x in sample["shares"]])
    fine = np.array([1 - posterior[tuple(v)] for v in sample["votes"]])
    share = min(max(fine.mean(), 0.01), 0.99)
    # With the intercept held at the classes' log odds, texts of a few words stay near the average.
    return QualityModel(*fit_logistic(row, col, value, fine, np.ones(len(fine)), SHAPE_BUCKETS, 1e-5, 600, float(np.log(share / (1 - share)))))


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """One row per described document: doc_id and score (0 to 1, higher: better).

    Null and empty texts score 0, as they hold nothing to learn from. Repeated
    rows are scored each.
    """
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(slots: pd.Series, shares: pd.Series) -> pd.Series:
        m = shared.value
        return pd.Series([float(sigmoid(m.bias + m.weights[np.asarray(s, np.int64)] @ np.asarray(x, float))) if len(s) else 0.0 for s, x in zip(slots, shares)])

    return described.select("doc_id", score("slots", "shares").alias("score"))
