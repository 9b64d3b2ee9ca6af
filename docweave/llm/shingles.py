"""Hashed word shingles of many texts at once, with NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random value for each byte; A-Z have those of a-z.
_VALUES = np.random.default_rng(20_260_101).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]


@lru_cache(maxsize=2)
def _chunk_powers(base: np.uint64) -> np.ndarray:
    return _powers(base, 2 * _CHUNK + 1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if n <= 2 * _CHUNK:
        return _chunk_powers(base)[:n]
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, ignoring the case of A-Z, and the number of its text.

    ``data`` holds the texts' UTF-8 bytes, text ``i`` from ``offsets[i]`` to
    ``offsets[i + 1]``; words are runs without ASCII white space.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    at = offsets[(offsets < len(data))]
    first[at] = word[at]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(done + 1, int(np.searchsorted(starts, low + _CHUNK)))
        high = starts[stop] if stop < len(starts) else len(data)
        values = _VALUES[data[low:high]] * _powers(_BASE, high - low)
        values[~word[low:high]] = 0
        own = starts[done:stop] - low
        hashes[done:stop] = np.add.reduceat(values, own) * _powers(_INVERSE, int(own[-1]) + 1)[own]
        done = stop
    return mix(hashes), np.searchsorted(offsets, starts, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and the number of each one's text.

    A text of fewer words gives all of them as one shingle; one without words none.
    """
    words, texts = word_hashes(data, offsets)
    counts = np.bincount(texts, minlength=len(offsets) - 1)
    begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
    short = np.flatnonzero((counts > 0) & (counts < size))
    runs = np.flatnonzero(texts[:len(words) - size + 1] == texts[size - 1:]) if len(words) >= size else np.empty(0, int)
    at = np.concatenate([runs, begin[short]])
    at.sort()
    length = np.minimum(counts[texts[at]], size)
    out = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        more = words[np.minimum(at + k, len(words) - 1)]
        out = np.where(inside, mix(out * _BASE + more), out)
    return out, texts[at]
