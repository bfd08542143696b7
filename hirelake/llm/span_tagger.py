"""A linear-chain conditional random field that marks toxic words.

A chain covers the words between two sentence ends and has two states, clean and
toxic. With two states, the forward and backward messages reduce to one ratio per
word, and all chains of a batch advance together.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from math import log, nan

import numpy as np

# A-Z count as a-z, sentence ends as full stops, other ASCII characters but letters as blanks.
FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else 46 if c in b".!?\n" else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_END = b"."
_LIMIT = 30.0
# Chains are cut at this many words in training, so that all of them advance in few steps.
_LONGEST = 64


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words and sentence ends of a UTF-8 text."""
    return text.translate(FOLDED).replace(_END, b" . ").split()


def features(word: bytes) -> list[bytes]:
    """The word itself and its first four to eight bytes."""
    return [b"=" + word, *[word[:n] for n in range(4, min(len(word), 8) + 1)]]


class Chains:
    """The runs of true values of ``inside``, longest first, which all advance together."""

    def __init__(self, inside: np.ndarray):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = starts[order], lengths[order]
        # How many chains have more than t words.
        self.active = np.searchsorted(-self.lengths, -np.arange(int(lengths.max(initial=0))), side="left")

    def messages(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of each word for being toxic.

        ``scores`` has the log-odds of each word alone, ``moves`` the weights of
        the four transitions, from state to state.
        """
        weight = np.exp(np.clip(scores, -_LIMIT, _LIMIT))
        forward, backward = weight.copy(), np.ones_like(weight)
        for t, n in enumerate(self.active[1:], 1):
            at = self.starts[:n] + t
            odds = forward[at - 1]
            forward[at] = np.clip(weight[at] * (moves[0, 1] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[1, 0]), 1e-30, 1e30)
        for t in range(len(self.active) - 2, -1, -1):
            at = self.starts[: self.active[t + 1]] + t
            after = weight[at + 1] * backward[at + 1]
            backward[at] = np.clip((moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after), 1e-30, 1e30)
        return forward, backward


@dataclass
class SpanTagger:
    """Weights of features and transitions; ``marginals`` gives each word's toxicity.

    ``scale`` multiplies all odds, and so sets which texts a fixed limit rejects.
    """

    weights: dict[bytes, float]
    bias: float
    moves: np.ndarray
    scale: float = 1.0
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def _scores(self, words: list[bytes]) -> np.ndarray:
        """The log-odds of each word, and no number for sentence ends."""
        if len(self.known) > 300_000:
            self.known.clear()
        weights = self.weights
        for word in set(words).difference(self.known):
            self.known[word] = nan if word == _END else self.bias + sum([weights[f] for f in features(word) if f in weights])
        return np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))

    def marginals(self, texts: list[bytes]) -> list[np.ndarray]:
        """The probability of each word of each text to be toxic."""
        scores = [self._scores([*tokens(text), _END]) for text in texts]
        joined = np.concatenate([np.zeros(0), *scores])
        inside = ~np.isnan(joined)
        forward, backward = Chains(inside).messages(np.nan_to_num(joined), self.moves)
        odds = forward * backward * self.scale
        found = np.split(odds / (1 + odds), np.cumsum([len(s) for s in scores])[:-1]) if texts else []
        return [f[~np.isnan(s)] for f, s in zip(found, scores, strict=True)]


def label_features(texts: list[bytes], toxic: list[bool], doubt: float = 12.0) -> set[bytes]:
    """The features that speak for a toxic text.

    One counts if it occurs in toxic texts so much more often than chance allows
    that the log-likelihood ratio is over ``doubt``, and in clean ones rarely.
    """
    seen, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, toxic, strict=True) if label):
        seen.update({f for w in set(tokens(text)) for f in features(w)})
    seen = {name: k for name, k in seen.items() if k >= 5}
    for text in (t for t, label in zip(texts, toxic, strict=True) if not label):
        clean.update({f for w in set(tokens(text)) for f in features(w) if f in seen})
    share = sum(toxic) / max(1, len(toxic))
    marked = set()
    for name, k in seen.items():
        n = k + clean[name]
        if 0 < share < 1 and k / n > 0.9:
            ratio = k * log(k / n / share) + ((n - k) * log((n - k) / n / (1 - share)) if n > k else 0)
            if ratio > doubt:
                marked.add(name)
    return marked


def _training_chains(texts: list[bytes], toxic: list[bool], most_words: int) -> tuple[list[bytes], list[bool]]:
    """Words with their labels: all chains with a toxic word, and others of at most ``most_words`` words."""
    marked = label_features(texts, toxic)
    words: list[bytes] = []
    truth: list[bool] = []
    # Clean chains come from all texts alike.
    count = max(1, sum(len(tokens(t)) for t in texts))
    for text, label in zip(texts, toxic, strict=True):
        own = tokens(text)
        quota, begin = most_words * len(own) / count + 20, 0
        ends = [i for i, w in enumerate(own) if w == _END]
        for end in sorted({*ends, *range(_LONGEST, len(own), _LONGEST), len(own)}):
            chain = [w for w in own[begin:end] if w != _END]
            labels = [label and not marked.isdisjoint(features(w)) for w in chain]
            if chain and (any(labels) or quota > 0):
                quota -= len(chain) * (not any(labels))
                words += [*chain, _END]
                truth += [*labels, False]
            begin = end
    return words, truth


def _scale(tagger: SpanTagger, texts: list[bytes], toxic: list[bool], limit: float) -> float:
    """The factor that puts ``limit`` in the middle of the gap where it parts the texts best.

    It is 1 at most: texts that served for training score too well to lower the bar.
    """
    most = np.array([m.max(initial=1e-12) for i in range(0, len(texts), 500) for m in tagger.marginals(texts[i : i + 500])])
    logits = np.log(most / (1 - most))
    order = np.argsort(logits)
    label = np.array(toxic, float)[order]
    # Errors if the first i texts count as clean, as shares of either kind.
    missed = np.cumsum(np.append(0, label)) / label.sum() - np.cumsum(np.append(0, 1 - label)) / (1 - label).sum()
    best = min(max(int(np.argmin(missed)), 1), len(order) - 1)
    return min(1.0, float(np.exp(log(limit / (1 - limit)) - logits[order[best - 1 : best + 1]].mean())))


def fit(texts: list[bytes], toxic: list[bool], rounds: int = 80, rate: float = 0.5, decay: float = 1e-5, most_words: int = 300_000, limit: float = 0.7) -> SpanTagger:
    """Fit a tagger to texts labelled as a whole.

    The words of toxic texts that ``label_features`` names are the toxic ones; all
    others are clean. Sentences with toxic words are all used, others up to about
    ``most_words`` words. A text is toxic if a word reaches ``limit``. Without both
    kinds of text, no word is ever toxic.
    """
    words, truth = _training_chains(texts, toxic, most_words)
    y = np.array(truth, bool)
    if not y.any():
        return SpanTagger({}, -_LIMIT, np.ones((2, 2)))
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    names: dict[bytes, int] = {}
    slot = np.fromiter((names.setdefault(f, len(names)) for w in vocabulary for f in features(w)), np.int64)
    owner = np.repeat(np.arange(len(vocabulary)), [len(features(w)) for w in vocabulary])
    inside = np.fromiter((w != _END for w in words), bool, len(words))
    chains = Chains(inside)
    inner = np.flatnonzero(inside[:-1] & inside[1:])  # words with one after them in their chain
    seen = np.array([[np.sum((y[inner] == a) & (y[inner + 1] == b)) for b in (0, 1)] for a in (0, 1)], float)

    theta, moves = np.zeros(len(names) + 1), np.zeros((2, 2))
    theta[-1] = -4.0
    step, moves_step = np.full(len(theta), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        scores = (np.bincount(owner, theta[slot], len(vocabulary)) + theta[-1])[ids]
        chain = np.exp(moves)
        forward, backward = chains.messages(scores, chain)
        odds = forward * backward
        lost = np.bincount(ids, np.where(inside, y - odds / (1 + odds), 0), len(vocabulary))
        slope = np.append(np.bincount(slot, lost[owner], len(names)), lost.sum()) / len(y)
        slope[:-1] -= decay * theta[:-1]
        after = np.exp(np.clip(scores[inner + 1], -_LIMIT, _LIMIT)) * backward[inner + 1]
        both = np.stack([np.full(len(inner), chain[0, 0]), chain[0, 1] * after, forward[inner] * chain[1, 0], forward[inner] * chain[1, 1] * after])
        moves_slope = (seen - (both / both.sum(axis=0)).sum(axis=1).reshape(2, 2)) / len(y) - decay * moves
        step += slope**2
        moves_step += moves_slope**2
        theta += rate * slope / np.sqrt(step)
        moves += rate * moves_slope / np.sqrt(moves_step)
    weights = {f: float(theta[i]) for f, i in names.items() if abs(theta[i]) > 0.01}
    tagger = SpanTagger(weights, float(theta[-1]), np.exp(moves))
    tagger.scale = _scale(tagger, texts, toxic, limit)
    return tagger
