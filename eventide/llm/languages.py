"""Language of each word in mixed-language text by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.chain import Chain
from eventide.llm.samples import labelled_sample, one_array
from eventide.llm.words import chunks, split_words

EACH = 200           # documents of each language that the model is fitted on, at most
MOST_CHARS = 8000    # longer documents are not used for fitting
UNKNOWN = "und"


class LanguageModel:
    """Fitted from documents and their languages."""

    def __init__(self, sample: pa.Table):
        self.names, known = np.unique(np.asarray(sample["label"], dtype=object).astype(str), return_inverse=True)
        texts = one_array(sample["text"])
        self.chain = Chain(max(1, len(self.names)))
        if len(self.names) > 1:
            self.chain.fit(texts, np.repeat(known, np.diff(split_words(texts)[2])))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Expected share of each language among the words of each text, 0 for texts without words."""
        chance, (_, _, first) = self.chain.label(texts)
        total = np.concatenate((np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)))
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]


def languages(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
    each: int = EACH, most_chars: int = MOST_CHARS,
) -> DataFrame:
    """(id_col, lang_pred, score, shares) for every row of ``docs``, repeated ones included.

    ``labels`` (id_col, label_col) are the documents to learn from: of each language, at most
    ``each`` documents up to ``most_chars`` characters. Every word gets a chance for each
    language; ``shares`` is their mean over the text, ``lang_pred`` the largest (of equal ones
    the first by name) and ``score`` its share. Null texts and texts without a letter are 'und'
    with score 0, and so is everything if there is nothing to learn from.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    fitted = LanguageModel(labelled_sample(texts, known, each, most_chars))
    names = fitted.names.tolist()
    model = spark.sparkContext.broadcast(fitted)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch.column(1)):
                shares = model.value.shares(part)
                letters = np.asarray(pc.match_substring_regex(pc.fill_null(part, ""), r"\p{L}"))
                best = shares.argmax(axis=1)
                named = np.array([*names, UNKNOWN], dtype=object)[np.where(letters & (len(names) > 0), best, len(names))]
                score = np.where(named != UNKNOWN, shares[np.arange(len(part)), best], 0.0)
                pairs = [list(zip(names, row)) if names else [] for row in shares.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(named, pa.string()), pa.array(np.minimum(score, 1.0)),
                     pa.array(pairs, pa.map_(pa.string(), pa.float64()))],
                    ["id", "lang_pred", "score", "shares"],
                )
                done += len(part)

    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(predicted, f"id {kind}, lang_pred string, score double, shares map<string, double>")
    return out.withColumnRenamed("id", id_col)
