"""Text quality by support vectors over n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.samples import fit_sigmoid, labelled_sample, one_array, sigmoid
from eventide.llm.words import MIX, chunks, hash_words, mix, split_words

BITS = 20
EACH = 2000          # documents of either label that the model is fitted on, at most
MOST_CHARS = 20000   # longer documents are not used for fitting
COST = 1.0
EPOCHS = 20


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as rows of the weight table, and where each text begins:
    words and word pairs, and runs of one to three word shapes. A shape keeps what is not letter
    or digit, with rarer signs made one, and tells whether the word repeats the one before."""
    codes, words, first = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    shapes = pc.replace_substring_regex(words, r"\p{L}+", "a")
    shapes = pc.replace_substring_regex(shapes, r"\p{N}+", "0")
    shapes = pc.replace_substring_regex(shapes, r"[^a0.,;:!?'\"()-]+", "#")
    word, shape = hash_words(pc.utf8_lower(words))[codes], hash_words(shapes)[codes]
    inside = np.zeros(len(codes), bool)
    inside[1:] = text[1:] == text[:-1]
    again = inside.copy()
    again[1:] &= word[1:] == word[:-1]
    shape = mix(shape + again.astype(np.uint64))
    found = []
    for grams, most in ((word, 2), (shape, 3)):
        run, whole = grams, np.ones(len(codes), bool)
        for n in range(1, most + 1):
            if n > 1:
                run = np.concatenate((run[:1], mix(run[:-1] * MIX + grams[1:])))
                whole = inside & np.concatenate(([False], whole[:-1]))
            row = (mix(run + np.uint64(n + 10 * most)) >> np.uint64(64 - BITS)).astype(np.int64)
            found.append((text[whole] << BITS) + row[whole])
    held = np.sort(np.concatenate(found))
    held = held[np.concatenate((np.ones(min(1, len(held)), bool), held[1:] != held[:-1]))]
    return held & ((1 << BITS) - 1), np.searchsorted(held >> BITS, np.arange(len(texts) + 1))


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; the bias is the last."""
    weights = np.zeros((1 << BITS) + 1)
    dual = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = sign[i] * (values[i] @ weights[rows[i]] + weights[-1]) - 1
            new = min(max(dual[i] - slope / 2, 0.0), cost[i])  # values have length 1, the bias adds 1
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                weights[-1] += (new - dual[i]) * sign[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


class QualityModel:
    """Fitted from documents and their labels, 1 for good ones."""

    def __init__(self, sample: pa.Table):
        good = np.asarray(sample["label"]).astype(np.int64)
        self.ratio, self.weights, self.fitted = np.zeros(1 << BITS), np.zeros((1 << BITS) + 1), np.array([1.0, 0.0])
        if len(np.unique(good)) < 2:
            return
        rows, begin = indicators(one_array(sample["text"]))
        fit = np.arange(len(good)) % 4 != 0
        fit |= len(np.unique(good[fit])) < 2
        text = np.repeat(np.arange(len(good)), np.diff(begin))
        counts = [1 + np.bincount(rows[fit[text] & (good[text] == k)], minlength=1 << BITS) for k in (0, 1)]
        self.ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        parts = [rows[begin[i] : begin[i + 1]] for i in np.flatnonzero(fit)]
        values = [self._scaled(part) for part in parts]
        share = np.bincount(good[fit], minlength=2) / fit.sum()
        self.weights = dual_descent(parts, values, 2.0 * good[fit] - 1, COST / (2 * share[good[fit]] + 1e-9))
        rest = ~fit if len(np.unique(good[~fit])) == 2 else fit
        margin = self._margins(rows, begin)
        self.fitted = fit_sigmoid(margin[rest, None], good[rest], np.asarray(sample["weight"])[rest])
        self.ratio, self.weights = self.ratio.astype(np.float32), self.weights.astype(np.float32)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        values = self.ratio[rows]
        return values / (np.linalg.norm(values) + 1e-12)

    def _margins(self, rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
        ratio = self.ratio[rows].astype(np.float64)
        total = np.concatenate(([0.0], np.cumsum(ratio * self.weights[rows])))
        size = np.concatenate(([0.0], np.cumsum(ratio * ratio)))
        length = np.sqrt(np.maximum(size[begin[1:]] - size[begin[:-1]], 0)) + 1e-12
        return (total[begin[1:]] - total[begin[:-1]]) / length + self.weights[-1]

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self._margins(*indicators(texts))[:, None], self.fitted)


def quality_score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    each: int = EACH, most_chars: int = MOST_CHARS,
) -> Column:
    """A column of ``docs``: the chance that the text is good, 0 to 1.

    ``labels`` (id_col, label_col 0 or 1) are the documents to learn from: of each label, at most
    ``each`` documents up to ``most_chars`` characters. Null and empty texts get the score of a
    text without n-grams. Without documents of both labels every score is one half.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    model = docs.sparkSession.sparkContext.broadcast(QualityModel(labelled_sample(texts, known, each, most_chars)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([model.value.score(part) for part in chunks(batch)] or [np.zeros(0)]))

    return score(F.col(text_col))
