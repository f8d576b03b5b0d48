"""Hashed word shingles of whole texts.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.  Words and
shingles are 64-bit hashes computed for all words of a text at once.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[_SPACE] = 0
_BASE = U(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | U(1)
_powers = np.zeros(0, np.uint64)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        _powers = np.cumprod(np.full(2 * length, _BASE), dtype=np.uint64)
    return _powers


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of ``text``, in order; none for null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    starts -= starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return scramble(np.add.reduceat(_BYTE[data] * _power_table(int(lengths.max()))[place], starts))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, U(size))
    for i in range(size):
        runs += hashes[i:len(hashes) - size + 1 + i] * _PLACE[i]
    return np.unique(scramble(runs))
