"""Features of distinct words - the whole word, affixes, byte trigrams and shape - as rows of a
hashed weight table, computed for all words at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.llm.words import bytes_of, hash_words, mix

BITS = 20
AFFIXES = (2, 3, 4, 5, 6)   # lengths in bytes
PUNCTUATION = ".,;:!?\"'()[]{}«»“”‘’…"
PRIME = np.uint64(0x100000001B3)


class WordFeatures:
    """Rows of the weight table for each of some distinct words: a fixed number for the word and
    its affixes, and any number for its trigrams."""

    def __init__(self, words: pa.Array):
        plain = pc.utf8_trim(pc.utf8_lower(words), characters=PUNCTUATION)
        start, letters = bytes_of(plain)
        letters = np.concatenate((letters, np.zeros(8, np.uint64)))
        begin, size = start[:-1], np.diff(start)
        columns = []

        def add(kind: int, value: np.ndarray, there: np.ndarray | None = None) -> None:
            row = (mix(value + np.uint64(kind) * PRIME) >> np.uint64(64 - BITS)).astype(np.int64)
            columns.append(row if there is None else np.where(there, row, 0))

        with np.errstate(over="ignore"):
            add(1, hash_words(plain))
            head, tail = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
            for k in range(AFFIXES[-1]):
                head = head * PRIME + letters[np.minimum(begin + k, len(letters) - 1)]
                tail = tail * PRIME + letters[np.maximum(start[1:] - 1 - k, 0)]
                if k + 1 in AFFIXES:
                    add(10 + k, head, size > k + 1)
                    add(30 + k, tail, size > k + 1)
            word_has = [np.asarray(pc.match_substring_regex(words, p)) for p in (r"\d", r"\p{Lu}", r"[^\p{L}\p{N}]")]
            add(50, sum(np.uint64(1 << i) * has for i, has in enumerate(word_has)) + np.uint64(8) * np.minimum(size, 12).astype(np.uint64))
            self.fixed = np.stack(columns, axis=1)
            count = np.maximum(size - 2, 0)
            self.start = np.concatenate(([0], np.cumsum(count)))
            at = np.arange(self.start[-1]) + np.repeat(begin - self.start[:-1], count)
            triple = (letters[at] * PRIME + letters[at + 1]) * PRIME + letters[at + 2]
            self.trigrams = (mix(triple + np.uint64(70) * PRIME) >> np.uint64(64 - BITS)).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, by label."""
        out = np.zeros((len(self.fixed), weights.shape[1]), np.float64)
        for column in self.fixed.T:
            out += weights[column]
        some = np.flatnonzero(np.diff(self.start))
        if len(some):
            out[some] += np.add.reduceat(weights[self.trigrams], self.start[some], axis=0)
        return out

    def spread(self, values: np.ndarray) -> np.ndarray:
        """The other way: each word's values added to the rows of its features."""
        out = np.empty((1 << BITS, values.shape[1]))
        each = np.repeat(np.arange(len(self.fixed)), np.diff(self.start))
        for k in range(values.shape[1]):
            out[:, k] = np.bincount(self.fixed.ravel(), np.repeat(values[:, k], self.fixed.shape[1]), 1 << BITS)
            out[:, k] += np.bincount(self.trigrams, values[each, k], 1 << BITS)
        return out
