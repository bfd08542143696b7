"""A run-length index of a set of byte strings, for finding long repeats.

The strings are sorted by suffix, which gives their Burrows-Wheeler transform.
Within a run of equal letters of the transform, the match of a suffix with its
neighbour is one letter shorter than that of the suffix before it in the text.
So only the ends of runs are sampled: a match that starts at a sample covers all
matches up to the next one. In repetitive text the runs are few.
"""

from __future__ import annotations

import numpy as np

_FIRST = 7


class RunIndex:
    """Samples at the run ends of the transform of ``parts``.

    Attributes
    ----------
    text : all parts, one after the other
    bounds : where each part starts, and the total length
    first, second : text positions of suffixes that are neighbours at a run's end
    lengths : how far these two agree
    """

    def __init__(self, parts: list[bytes]):
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.text = np.frombuffer(b"".join(parts), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        n = len(self.text)
        self._left = np.repeat(self.bounds[1:], sizes) - np.arange(n)  # letters up to the part's end
        order = self._sort(int(sizes.max(initial=0)))
        before = self.text[order - 1].astype(np.int16)
        before[np.isin(order, self.bounds[:-1])] = -1
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
        self.first, self.second = order[ends], order[ends + 1]
        self.lengths = self._agreement(self.first, self.second)

    def _sort(self, longest: int) -> np.ndarray:
        """The suffix array; the end of a part sorts before every letter, equal suffixes by place."""
        n = len(self.text)
        padded = np.concatenate([self.text.astype(np.int64) + 1, np.zeros(_FIRST, np.int64)])
        key = np.zeros(n, np.int64)
        for i in range(_FIRST):
            key = key * 257 + np.where(self._left > i, padded[i : n + i], 0)
        self._ranks, depth = [], _FIRST
        while True:
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
            self._ranks.append((depth, rank))
            if depth >= longest:
                return np.argsort(rank * n + np.arange(n))
            later = np.zeros(n, np.int64)
            later[: n - depth] = rank[depth:]
            key = rank * (n + 1) + np.where(self._left > depth, later, 0)
            depth *= 2

    def _agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common start of the suffixes at ``a`` and ``b``."""
        most = np.minimum(self._left[a], self._left[b])
        agreed = np.zeros(len(a), np.int64)
        last = len(self.text) - 1
        for depth, rank in reversed(self._ranks):
            same = rank[np.minimum(a + agreed, last)] == rank[np.minimum(b + agreed, last)]
            agreed += np.where(same & (agreed < most), depth, 0)
        for _ in range(_FIRST - 1):
            same = self.text[np.minimum(a + agreed, last)] == self.text[np.minimum(b + agreed, last)]
            agreed += same & (agreed < most)
        return np.minimum(agreed, most)

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans covered by strings of ``length`` or more that occur again: part, start, end."""
        long = self.lengths >= length
        starts = np.concatenate([self.first[long], self.second[long]])
        ends = starts + np.tile(self.lengths[long], 2)
        part = np.searchsorted(self.bounds, starts, side="right") - 1
        return part, starts - self.bounds[part], ends - self.bounds[part]
