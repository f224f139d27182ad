"""A linear-chain conditional random field over the words of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventide.llm.word_features import BITS, WordFeatures
from eventide.llm.words import split_words

ROUNDS = 30
STEP = 0.15


def _messages(local: np.ndarray, move: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Forward messages m[t] = local[t] * (m[t-1] @ move), begun anew where ``fresh``; each row sums to 1.

    All words form one long chain, cut in about as many runs as a run has words. One pass takes
    every run's product of steps, one pass over the runs finds what enters each, one pass fills
    the messages in. So texts of any length cost the same for each word.
    """
    n, k = local.shape
    length = max(1, int(np.sqrt(n)))
    runs = -(-n // length)
    padded = np.ones((runs * length, k))
    padded[:n] = local
    padded = padded.reshape(runs, length, k)
    again = np.zeros(runs * length, bool)
    again[:n] = fresh
    again = again.reshape(runs, length)

    product = np.broadcast_to(np.eye(k), (runs, k, k)).copy()
    for t in range(length):
        product = product.reshape(-1, k) @ move
        product = product.reshape(runs, k, k)
        product[again[:, t]] = 1.0
        product *= padded[:, t, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    enter = np.empty((runs, k))
    state = np.full(k, 1.0 / k)
    for r in range(runs):
        enter[r] = state
        state = state @ product[r]
        state = state / state.sum()
    out = np.empty((runs, length, k))
    for t in range(length):
        enter = enter @ move
        enter[again[:, t]] = 1.0
        enter = enter * padded[:, t]
        enter /= enter.sum(axis=1, keepdims=True)
        out[:, t] = enter
    return out.reshape(-1, k)[:n]


def marginals(scores: np.ndarray, moves: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's label probabilities, and the expected label-to-label steps.
    ``scores``: words by labels; ``moves``: label by next label; ``begin``: first word of each text."""
    n, k = scores.shape
    if not n:
        return scores, np.zeros((k, k))
    fresh = np.zeros(n + 1, bool)
    fresh[begin] = True
    fresh[0] = fresh[n] = True
    local = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))
    move = np.exp(moves - moves.max())
    ahead = _messages(local, move, fresh[:-1])
    back = _messages(local[::-1], move.T, fresh[1:][::-1])[::-1]
    here = ahead * back / local
    here /= here.sum(axis=1, keepdims=True)
    inside = np.flatnonzero(~fresh[1:n])
    before, after = ahead[inside], back[inside + 1]
    size = ((before @ move) * after).sum(axis=1, keepdims=True)
    return here, move * (before.T @ (after / size))


class Chain:
    """Weights of word features by label, and of steps between labels."""

    def __init__(self, labels: int):
        self.weights = np.zeros((1 << BITS, labels))
        self.moves = np.zeros((labels, labels))

    def fit(self, texts: pa.Array, truth: np.ndarray, penalty: float = 1e-3) -> Chain:
        """Maximum likelihood by gradient steps scaled per weight. ``truth``: the label of every
        word of ``texts``, as :func:`split_words` splits them."""
        codes, words, first = split_words(texts)
        features, labels = WordFeatures(words), self.weights.shape[1]
        begin = first[:-1][np.diff(first) > 0]
        actual = np.stack([np.bincount(codes, truth == k, len(words)) for k in range(labels)], axis=1)
        inside = np.ones(len(codes), bool)
        inside[begin] = False
        step = np.flatnonzero(inside)
        steps = np.bincount(truth[step - 1] * labels + truth[step], minlength=labels * labels).reshape(labels, labels)
        seen, seen_moves = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        for _ in range(ROUNDS):
            here, expected = marginals(features.scores(self.weights)[codes], self.moves, begin)
            found = np.stack([np.bincount(codes, here[:, k], len(words)) for k in range(labels)], axis=1)
            slope = features.spread(actual - found) - penalty * len(codes) ** 0.5 * self.weights
            slope_moves = steps - expected - self.moves
            seen += slope**2
            seen_moves += slope_moves**2
            self.weights += STEP * slope / np.sqrt(seen)
            self.moves += STEP * slope_moves / np.sqrt(seen_moves)
        self.weights = self.weights.astype(np.float32)
        return self

    def label(self, texts: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Label probabilities of every word, and the words as :func:`split_words` gives them."""
        codes, words, first = split_words(texts)
        scores = WordFeatures(words).scores(self.weights)[codes]
        return marginals(scores, self.moves, first[:-1][np.diff(first) > 0])[0], (codes, words, first)
