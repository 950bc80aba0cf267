"""Logistic regressions of a penalty grid against a plain solver, and the hooks of the grid job."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import linear as LN
from riskloom.plans import linear


def _plain(x, y, penalty):
    """Proximal gradient steps until nothing moves."""
    xb = np.column_stack([np.ones(len(x)), x])
    w, rate = np.zeros(xb.shape[1]), 1 / (penalty.c * np.linalg.norm(xb, 2) ** 2 / 4 + 1)
    for _ in range(200_000):
        slope = penalty.c * xb.T @ (1 / (1 + np.exp(-xb @ w)) - y)
        if penalty.kind == "l2":
            new = w - rate * (slope + np.r_[0.0, w[1:]])
        else:
            new = w - rate * slope
            new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate, 0)
        if np.abs(new - w).max() < 1e-12:
            return new
        w = new
    return w


def test_weights_match_a_plain_solver(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(240, 4)) * [1, 3, 0.2, 1]
    y = (rng.random(240) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))).astype(float)
    fold = np.arange(240) % 2 + 1
    rows = spark.createDataFrame([(float(b), int(k), [float(v) for v in a]) for a, b, k in zip(x, y, fold)],
                                 "label double, fold int, features array<double>").repartition(3)
    penalties = [LN.Penalty("l1", 0.2), LN.Penalty("l2", 2.0)]
    found = LN.fit_logistic_models(rows, penalties, [1, 2])
    for i, penalty in enumerate(penalties):
        for k in (1, 2):
            assert np.allclose(found[i, k - 1], _plain(x[fold != k], y[fold != k], penalty), atol=1e-5)
    assert (found[0, :, 1:] == 0).any()
    with pytest.raises(ValueError, match="penalty"):
        LN.Penalty("l3")


def test_grid_takes_other_estimators_folds_and_metrics(spark, sf001):
    from pyspark.ml.classification import LogisticRegression

    def halves(train):
        return train.withColumn("fold", (F.col("record_id") % 2 + 1).cast("int"))

    def highest(scored, groups):
        return scored.groupBy(*groups).agg(F.max("probability").alias("highest"))

    run_dir = os.path.join(tempfile.mkdtemp(prefix="grid-", dir="/tmp"), "run")
    out = linear.train_logistic_models(
        spark, sf001, [LN.Penalty("l2")], splitter=halves, metrics=(linear.auc, highest), run_dir=run_dir,
        estimator=lambda penalty: LogisticRegression(maxIter=5, regParam=0.1)).collect()
    assert out[0].asDict().keys() == {"penalty", "c", "fold", "rows", "auc", "highest"}
    rows = {r.fold: r.rows for r in out}
    assert rows[None] == rows[1] + rows[2] and {r.auc is None or 0 <= r.auc <= 1 for r in out} == {True}
    written = spark.read.parquet(f"{run_dir}/decisions")
    assert written.count() == written.select("id").distinct().count() > 0
