"""Word shingles of a text as vectorised 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache
def _letters() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2^64, and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of letter values times powers, from which ``span_hashes`` takes differences."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def shingle_set(text: bytes, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words of UTF-8 ``text``.

    A-Z count as a-z, and ASCII white space parts words. A text of fewer words
    is one shingle, and a text without words has none.
    """
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(np.frombuffer(b" ".join(parts), np.uint8))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(parts)) - 1
    return np.unique(span_hashes(sums, starts[: len(parts) - last], ends[last:]))
