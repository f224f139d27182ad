"""The models on labelled documents they have not learnt from, and their parts against plain versions."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import jobs
from eventide.llm.chain import marginals
from eventide.llm.languages import languages
from eventide.llm.quality_classifier import quality_score
from eventide.llm.toxicity import toxicity


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    texts = [(0, 4), (4, 5), (5, 7)]
    wanted = np.zeros((7, 3))
    for a, b in texts:
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + t, k] for t, k in enumerate(path)) + sum(moves[i, j] for i, j in zip(path, path[1:])))
            for t, k in enumerate(path):
                wanted[a + t, k] += weight
    wanted /= wanted.sum(axis=1, keepdims=True)
    found, steps = marginals(scores, moves, np.array([a for a, _ in texts]))
    assert np.allclose(found, wanted)
    assert np.isclose(steps.sum(), 7 - len(texts))


def accuracy(found, truth):
    rows = found.where("held_out").join(truth, "doc_id").select("found", "truth").collect()
    assert len(rows) > 50
    return sum(r.found == r.truth for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    found = jobs.toxic_documents(spark, root).withColumnRenamed("predicted", "found")
    truth = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("truth"))
    # Clean documents hold a toxic word now and then, so one alone must not decide.
    assert accuracy(found, truth) > 0.98
    flagged = found.where("held_out and found = 1").join(truth, "doc_id").agg(F.avg("truth"), F.count("truth")).first()
    assert flagged[0] > 0.95 and flagged[1] > 120


def test_quality_on_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    found = jobs.quality_documents(spark, root).withColumnRenamed("predicted", "found")
    truth = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("truth"))
    assert accuracy(found, truth) > 0.97


def test_language_on_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    found = jobs.document_languages(spark, root).withColumnRenamed("lang_pred", "found")
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null").select("doc_id", F.col("lang").alias("truth"))
    assert accuracy(found, truth) > 0.95


def test_odd_rows(spark):
    # Made-up texts; the columns score and spans stand for any that clash with results.
    rows = [(i, t, "x", "y") for i, t in enumerate([None, "", "  \n", "12 34 !?", "a" * 50_000, "fine words here", "bad awful thing"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, spans string")
    labels = spark.createDataFrame([(5, 1, "en"), (6, 0, "de"), (None, None, None)], "doc_id long, mark int, lang string")
    scored = toxicity(docs, labels, label_col="mark").collect()
    assert len(scored) == 7 and all(0 <= r.score <= 1 for r in scored)
    good = docs.select("doc_id", quality_score(docs, labels, label_col="mark").alias("good")).collect()
    assert len(good) == 7 and all(0 <= r.good <= 1 for r in good)
    found = {r.doc_id: r for r in languages(docs, labels).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4 and found[5].lang_pred == "en"
    none = labels.limit(0)
    assert {r.lang_pred for r in languages(docs, none).collect()} == {"und"}
    assert toxicity(docs.limit(0), none, label_col="mark").count() == 0


def test_toxic_words_are_located(spark):
    # Made-up texts in which one word marks the toxic ones.
    rows = [(i, f"w{i % 7} w{i % 5} {'zork' if i % 2 else 'plain'} w{i % 3} end", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for r in toxicity(docs, docs).join(docs, "doc_id").collect():
        assert [r.text[s.start : s.end] for s in r.spans] == ["zork"] * r.toxic
