"""Model frame, exact stratified split and folds, the penalised fit and calibration."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F


def _frame(spark, n_per_class=(40, 25, 17), d=3, seed=7):
    """Small made-up design matrix: three features, labels loosely tied to them."""
    rng = np.random.default_rng(seed)
    rows = []
    mid = 1
    for label, n in enumerate(n_per_class):
        for _ in range(n):
            x = rng.normal(size=d) + label * 0.7
            x[0] = x[0] * 300 + 1500  # one rating-sized feature
            rows.append((mid, label, [float(v) for v in x]))
            mid += 1
    return spark.createDataFrame(rows, "match_id bigint, Result int, features array<double>")


def _gradient(model, pdf):
    x = np.array(pdf["features"].tolist())
    y = pdf["Result"].to_numpy()
    z = x @ model.weights.T + model.intercepts
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    r = p - np.eye(3)[y]
    return np.concatenate([(r.T @ x + model.weights).ravel(), r.sum(axis=0)]) / len(y)


def test_argmax_ties_go_to_the_lowest_label(spark):
    from matchlab.plans.metrics import argmax3
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (1 / 3, 1 / 3, 1 / 3), (0.1, 0.2, 0.7)],
                               "a double, b double, c double")
    got = [r[0] for r in df.select(argmax3(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [0, 1, 0, 2]


def _max_min(scores, labels):
    """Isotonic fit over distinct scores by the max-min formula."""
    xs = sorted(set(scores))
    means = []
    for x in xs:
        ys = [y for s, y in zip(scores, labels) if s == x]
        means.append((sum(ys), len(ys)))
    out = []
    for i in range(len(xs)):
        best = -1.0
        for j in range(i + 1):
            worst = 2.0
            for k in range(i, len(xs)):
                tot = sum(m[0] for m in means[j:k + 1])
                cnt = sum(m[1] for m in means[j:k + 1])
                worst = min(worst, tot / cnt)
            best = max(best, worst)
        out.append(best)
    return dict(zip(xs, out))


def test_train_outcome_model_beats_the_majority_class(spark, data_root):
    from matchlab import jobs
    d = os.path.join(data_root, "sf0.01")
    scored = jobs.train_outcome_model(spark, d).toPandas()
    acc = (scored["prediction"] == scored["Result"]).mean()
    majority = scored["Result"].value_counts(normalize=True).max()
    assert acc > majority
    p = scored[["p0", "p1", "p2"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9)
    weights = jobs.fit_outcome_model(spark, d).count()
    assert weights == 3 * 37
    train = jobs._split(spark, d, 7).where(~F.col("is_test")).select("features", "Result").toPandas()
    assert np.abs(_gradient(jobs._fitted(spark, d, 7), train)).max() < 1e-4
