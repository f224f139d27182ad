"""Toxic passages by a linear-chain conditional random field, and document scores from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.chain import Chain
from eventide.llm.samples import fit_sigmoid, labelled_sample, one_array, sigmoid
from eventide.llm.word_features import BITS, WordFeatures
from eventide.llm.words import chunks, split_words

EACH = 1000          # documents of either label that the model is fitted on, at most
MOST_CHARS = 8000    # longer documents are not used for fitting
EXCESS = 25          # log-likelihood ratio by which a word or affix must lean to toxic documents
ODDS = 30            # how many times more often it must stand in them
FAINT = 0.2          # chance below which a word is no evidence
SPANS = "array<struct<start: int, end: int, chance: double>>"


def label_words(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Word labels from document labels: 1 for words of toxic documents that are themselves, or
    have an affix, far more common in toxic documents than in others."""
    codes, words, first = split_words(texts)
    rows = WordFeatures(words).fixed[:, :-1]  # the last one is the shape
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = np.unique(text * len(words) + codes) if len(codes) else np.zeros(0, np.int64)
    counts = [np.bincount(rows[(pairs % len(words))[toxic[pairs // len(words)] == k]].ravel(), minlength=1 << BITS) for k in (0, 1)]
    share = toxic.mean()
    both = counts[0] + counts[1] + 1e-9
    ratio = 2 * sum(n * np.log(np.maximum(n, 1) / (both * s)) for n, s in zip(counts, (1 - share, share)))
    marked = (ratio >= EXCESS) & (counts[1] * (1 - share) > ODDS * (counts[0] + 0.1) * share)
    marked[0] = False  # words too short for an affix
    return (marked[rows].any(axis=1)[codes] & (toxic[text] == 1)).astype(np.int64)


def _evidence(chance: np.ndarray, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What speaks for each text being toxic: how many toxic words it is expected to hold, how many
    different ones, and its length, all as logarithms. Words that are hardly likely to be toxic
    count for nothing, or they would add up in long texts."""
    some = np.flatnonzero(chance >= FAINT)
    text = np.searchsorted(first, some, side="right") - 1
    order = np.lexsort((-chance[some], codes[some], text))
    some, text = some[order], text[order]
    fresh = np.ones(len(some), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (codes[some][1:] != codes[some][:-1])
    count = [np.bincount(text[part], chance[some[part]], len(first) - 1) for part in (slice(None), fresh)]
    return np.log(np.column_stack((*(n + 0.1 for n in count), np.diff(first) + 10)))


class ToxicityModel:
    """Fitted from documents and their labels; scores whole texts and names the toxic words."""

    def __init__(self, sample: pa.Table):
        texts, toxic = one_array(sample["text"]), np.asarray(sample["label"]).astype(np.int64)
        self.chain = Chain(2)
        self.fitted = np.array([0.0, 0.0, 0.0, -3.0])
        if len(np.unique(toxic)) == 2:
            fit = np.arange(len(toxic)) % 4 != 0
            fit |= len(np.unique(toxic[fit])) < 2
            part = texts.filter(pa.array(fit))
            self.chain.fit(part, label_words(part, toxic[fit]))
            chance, (codes, _, first) = self.chain.label(texts)
            rest = ~fit if len(np.unique(toxic[~fit])) == 2 else fit
            x = _evidence(chance[:, 1], codes, first)
            self.fitted = fit_sigmoid(x[rest], toxic[rest], np.asarray(sample["weight"])[rest])

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        chance, (codes, words, first) = self.chain.label(texts)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        found = np.flatnonzero(chance[:, 1] >= 0.5)
        if len(found):
            holder = np.searchsorted(first, found, side="right") - 1
            for i in np.unique(holder).tolist():
                text, end = texts[i].as_py(), 0
                for k, word in zip(range(first[i], first[i + 1]), words.take(pa.array(codes[first[i] : first[i + 1]])).to_pylist()):
                    start = text.index(word, end)
                    end = start + len(word)
                    if chance[k, 1] >= 0.5:
                        spans[i].append({"start": start, "end": end, "chance": float(chance[k, 1])})
        return sigmoid(_evidence(chance[:, 1], codes, first), self.fitted), spans


def toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    each: int = EACH, most_chars: int = MOST_CHARS,
) -> DataFrame:
    """(id_col, score, spans) for every row of ``docs``, repeated ones included.

    ``labels`` (id_col, label_col 0 or 1) are the documents to learn from: of each label, at most
    ``each`` documents up to ``most_chars`` characters. ``score`` is the chance that the text is
    toxic; ``spans`` are the toxic words with their character offsets. Null and empty texts get
    the score of a text without toxic words. Without documents of both labels, every score is low.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    model = spark.sparkContext.broadcast(ToxicityModel(labelled_sample(texts, known, each, most_chars)))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch.column(1)):
                score, spans = model.value.score(part)
                ids = batch.column(0).slice(done, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array(spans, kind)], ["id", "score", "spans"])
                done += len(part)

    kind_of_id = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scored, f"id {kind_of_id}, score double, spans {SPANS}").withColumnRenamed("id", id_col)
