"""Hashes of words and byte windows for many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
#: a random 64-bit value for each byte, and the odd base of the polynomial hash
BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PLACE = _RANDOM.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHasher:
    """Hashes any span of a byte array in constant time, from running sums."""

    def __init__(self, data: np.ndarray):
        terms = BYTE_VALUES[data] * powers(BASE, len(data))
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.inverse = powers(INVERSE, len(data) + 1)

    def __call__(self, starts, ends) -> np.ndarray:
        """Equal spans have equal hashes wherever they start."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, and the index of each text's first word.

    ``offsets`` are the texts' bounds in ``data``.  Only A-Z are lower-cased, and
    only ASCII white space separates words.
    """
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    gap = SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
    fresh[offsets] = True
    begins = ~gap & (fresh[:-1] | np.concatenate([[True], gap[:-1]]))
    stops = ~gap & (fresh[1:] | np.concatenate([gap[1:], [True]]))
    starts = np.flatnonzero(begins)
    hashes = SpanHasher(LOWER[data])(starts, np.flatnonzero(stops) + 1)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words, first = word_hashes(data, offsets)
    n = max(len(words) - size + 1, 0)
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        joined += words[k : k + n] * PLACE[k]
    joined = mix(joined)
    sets = []
    for start, end in zip(first, first[1:]):
        if end - start >= size:
            sets.append(np.unique(joined[start : end - size + 1]))
        elif end > start:
            short = words[start:end] * PLACE[: end - start]
            sets.append(mix(np.array([short.sum(dtype=np.uint64) + np.uint64(end - start)])))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
