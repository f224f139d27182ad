"""Related feeds and click prediction, against plain versions."""

import os
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from eventide.plans import impressions, ranking


def test_alike_feeds_match_exact_fractions(spark):
    rng = random.Random(5)
    clicks = [(u, f) for u in range(60) for f in rng.choices(range(25), k=rng.randint(1, 6))] + [(1000, f) for f in range(25)] + [(2000, 99)]
    users: dict[int, set] = {}
    for user, feed in clicks:
        users.setdefault(feed, set()).add(user)
    want = []
    for a in users:
        common = {b: len(users[a] & users[b]) for b in users if b != a and users[a] & users[b]}
        best = sorted(common, key=lambda b: (-Fraction(common[b] ** 2, len(users[a]) * len(users[b])), b))[:10]
        want += [(a, pos, b, common[b]) for pos, b in enumerate(best, 1)]
    got = ranking.alike(spark.createDataFrame(clicks, "user_id long, feed_id long")).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    for r in got:
        assert r.similarity == pytest.approx(r.n_both / (len(users[r.feed_id]) * len(users[r.related_id])) ** 0.5)


def fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([2 * ranking.PENALTY] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
    return w


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_prediction_matches_newtons_method(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    shown = impressions.impression_features(spark, root).toPandas()
    credited = impressions.click_attribution(spark, root).toPandas().dropna(subset=["reveal_id"])
    first = credited.groupby("reveal_id")["action_ms"].min()
    x = np.log1p(shown[[c for c in shown if c.startswith("rt_")]].fillna(0).astype(float).to_numpy())
    clicked = shown["action_id"].map(first)
    old = (shown["action_ms"] < ranking.LAST_DAY_MS).to_numpy()
    w = fitted(x[old], (clicked < ranking.LAST_DAY_MS).to_numpy()[old].astype(float))
    want = pd.DataFrame({"clicked": clicked.notna(), "p": 1 / (1 + np.exp(-x @ w[:-1] - w[-1]))}).set_index(shown["action_id"])[~old]
    got = ranking.click_prediction(spark, root).toPandas().set_index("action_id").loc[want.index]
    assert len(got) == len(want) > 0
    assert (got["clicked"] == want["clicked"]).all()
    assert np.abs(got["p_click"] - want["p"]).max() < 1e-6


def test_click_probability_without_two_outcomes(spark):
    schema = "x array<double>, clicked boolean"
    scored = spark.createDataFrame([(1, [0.5])], "id int, x array<double>")
    for rows, want in (([], None), ([([1.0], True), ([2.0], True)], 1.0), ([([1.0], False)], 0.0)):
        assert ranking.click_probability(spark.createDataFrame(rows, schema), scored).first()["p_click"] == want


def test_scored_rows_carry_no_model(spark, capsys):
    training = spark.createDataFrame([([float(i % 5)], i % 3 == 0) for i in range(30)], "x array<double>, clicked boolean")
    found = ranking.click_probability(training, spark.createDataFrame([(1, [0.5])], "id int, x array<double>"))
    assert 0 < found.first()["p_click"] < 1
    found.explain(True)
    assert "UDF" not in capsys.readouterr().out
