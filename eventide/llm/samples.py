"""Bounded samples of labelled texts for fitting classifiers, and turning margins into chances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, each: int, most_chars: int) -> pa.Table:
    """(text, label, weight) of at most ``each`` documents for every label, in the order of a hash
    of their ids; those longer than ``most_chars`` are passed over. ``weight`` is how many
    labelled documents a row stands for.

    ``texts`` (id, text) and ``labels`` (id, label) may hold nulls, which are left out. The
    sample comes to the driver: each x labels x most_chars characters at most.
    """
    labels = labels.where("id is not null and label is not null")
    totals = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_total"))
    # The smallest hashes are all below a bound that leaves about four times as many rows as
    # wanted, so what is put in order stays small however many are labelled.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 31))
    near = labels.join(F.broadcast(totals), "label").withColumn("_hash", place).where(
        F.col("_hash") <= F.lit(4 * each * (1 << 31)) / F.col("_total")
    )
    by_hash = Window.partitionBy("label").orderBy("_hash", "id")
    chosen = near.withColumn("_place", F.row_number().over(by_hash)).where(F.col("_place") <= each).select("id", "label", "_total")
    rows = texts.where(F.length("text") <= most_chars).join(F.broadcast(chosen), "id")
    table = rows.select("id", "text", "label", "_total").toArrow().sort_by("id").combine_chunks()
    values, codes = np.unique(np.asarray(table["label"]), return_inverse=True)
    weight = np.asarray(table["_total"]) / np.bincount(codes, minlength=len(values))[codes]
    text = table["text"].cast(pa.string())
    return pa.table({"text": text, "label": table["label"], "weight": weight})


def one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([*column.chunks, pa.array([], column.type)])


def fit_sigmoid(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights for the columns of ``x``, and last a bias, such that :func:`sigmoid` gives the chance
    of y = 1; by Newton steps."""
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.column_stack(((x - centre) / spread, np.ones(len(x))))
    weight = weight / weight.sum() * len(x)
    at = np.zeros(design.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (weight * (y - chance)) - 0.1 * at
        curve = (design * (weight * chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(len(at))
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return np.append(at[:-1] / spread, at[-1] - (at[:-1] * centre / spread).sum())


def sigmoid(x: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ fitted[:-1] + fitted[-1], -40, 40)))
