"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.arange(1, 257, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers = _inverse = np.ones(1, np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word between ASCII white space, A-Z read as a-z."""
    global _powers, _inverse
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) > len(_powers):
        _powers = np.cumprod(np.full(2 * len(data), _BASE, np.uint64))
        _inverse = np.cumprod(np.full(2 * len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = _BLANK[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    # Differences of a running polynomial, moved back to power zero, depend on the word alone.
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers[: len(data)], out=running[1:])
    starts = edges[::2]
    return _mix((running[edges[1::2]] - running[starts]) * _inverse[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, an empty one none."""
    if not text:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    mixed = hashes[: len(hashes) - run + 1] + np.uint64(run)
    for k in range(1, run):
        mixed = mixed * np.uint64(_BASE) + hashes[k : len(hashes) - run + 1 + k]
    mixed = np.sort(_mix(mixed))
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]
