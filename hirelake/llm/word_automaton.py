"""A generalised suffix automaton over the words of many items."""

from __future__ import annotations

from collections.abc import Iterable


class WordAutomaton:
    """Accepts every run of words of the given items, and knows the items of each window.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one. States and links are those of the usual online construction, which
    restarts at the root for each item.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(name)
            else:
                for _, state, matched in self._walk(words):
                    if matched >= window:
                        self.windows.setdefault(self._cut(state), set()).add(name)

    def _add(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state for ``p``'s longest run and ``word``, split off if it also holds longer ones."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._add(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, p = self._add(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, word)
        return state

    def _cut(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _walk(self, words: list[bytes]) -> Iterable[tuple[int, int, int]]:
        """Position, state and length of the longest match that ends there, where there is one."""
        edges, link, length = self.next, self.link, self.length
        root, state, matched = edges[0], 0, 0
        for i, word in enumerate(words):
            if matched or word in root:
                while state and word not in edges[state]:
                    state = link[state]
                    matched = length[state]
                if word in edges[state]:
                    state = edges[state][word]
                    matched += 1
                    yield i, state, matched
                else:
                    matched = 0

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside any window that occurs, as half-open ranges, and the items hit."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for i, state, matched in self._walk(words):
            reach = 0
            if matched >= self.window:
                reach = self.window
                found |= self.windows[self._cut(state)]
            if self.short:
                at = state
                while at > 0:
                    for size, names in self.short.get(at, {}).items():
                        if size <= matched:
                            reach = max(reach, size)
                            found |= names
                    at = self.link[at]
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found
