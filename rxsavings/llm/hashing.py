"""64-bit hashes of the words of a text, computed for a whole text at once in numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240601)
_BYTE = _RANDOM.integers(0, 2 ** 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
PLACES = _RANDOM.integers(0, 2 ** 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2^64, kept between calls."""
    global _powers
    if len(_powers[0]) < count:
        size = max(count, 65536)
        steps = [np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2 ** 64))]
        for step in steps:
            step[0] = 1
        _powers = tuple(np.multiply.accumulate(step) for step in steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word; words are separated by spaces and the characters 9 to 13."""
    letters = np.frombuffer(data, np.uint8)
    blank = np.ones(len(letters) + 2, bool)
    blank[1:-1] = _BLANK[letters]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(letters) + 1)
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTE[letters] * power[:len(letters)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of `width` words, in order."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total += words[place:place + count] * PLACES[place]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words, with A-Z in lower case.

    A text with fewer words gives one hash for its whole sequence; one without words, none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(ngrams(words, min(width, len(words)))) if len(words) else words
