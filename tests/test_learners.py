"""Training jobs: the L2 logistic optimum, saved and resumed runs, other learners, folds and metrics."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from riskloom.operators import learners as L
from riskloom.operators import trees as TR


def test_many_nodes_are_scored_in_batches(spark, sf001):
    from riskloom.sources import outputs as O

    manifest, nodes = O.read_manifest(spark, sf001), O.read_tree_nodes(spark, sf001)
    manifest = manifest.orderBy("model_id").limit(2)
    folds = {r["model_id"]: r["fold"] for r in manifest.collect()}
    size = len(manifest.first()["feature_names"])
    rows = spark.createDataFrame([("test", i, None, [float(i * j % 7) for j in range(size)]) for i in range(9)],
                                 "dataset string, record_id long, fold int, features array<double>")
    found = []
    for limit in (10**6, 40):
        batches = TR.load_batches(manifest, nodes, limit)
        found.append({(r.model_id, r.record_id): r.margin for r in TR.score_fold_models(rows, folds, batches).collect()})
    assert len(batches) > 2 and found[0].keys() == found[1].keys()
    assert max(abs(found[0][k] - found[1][k]) for k in found[0]) < 1e-9


def test_l2_logistic_reaches_the_optimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2)) * [1.0, 50.0]
    y = (rng.random(300) < 1 / (1 + np.exp(-(x[:, 0] - 0.01 * x[:, 1])))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)],
                               "a double, b double, y int")
    mat = L.assemble(df, ["a", "b"], "y")
    model = L.l2_logistic(300, 1.0).fit(mat)
    got = np.r_[model.intercept, model.coefficients.toArray()]
    # Newton's method on C * sum(log-loss) + |w|^2 / 2 with an unpenalised intercept.
    xb = np.c_[np.ones(300), x]
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + np.r_[0.0, w[1:]]
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + np.diag([0.0, 1.0, 1.0])
        w -= np.linalg.solve(hess, grad)
    assert np.allclose(got, w, rtol=1e-3, atol=1e-6)


def test_other_learner_folds_and_metric(spark, sf001):
    from riskloom import schema as S
    from riskloom.operators import splits as SP
    from riskloom.plans import training as T

    def share_right(scored, groups):
        right = (F.col("probability") > 0.5) == (F.col("label") == 1)
        return scored.groupBy(*groups).agg(F.avg(right.cast("double")).alias("score"))

    preset = T.Preset("linear", "nofin", S.NO_STATEMENT_INPUTS, 0.1, learner="estimator", seeds=[1], n_folds=3,
                      estimator=lambda seed: L.l2_logistic(200), metric=share_right,
                      splitter=lambda train: SP.stratified_kfold(train, 3, 7, label=S.LABEL))
    res = T.cross_validate_preset(spark, sf001, preset)
    records = res.folds.count()
    assert res.oof.count() == records > 0 and res.oof.select("fold").distinct().count() == 3
    labels = T.C.load_labels(spark, sf001).select(S.ID, F.col(S.LABEL).alias("label"))
    assert 0.8 < T._cv_report(res.oof, labels, preset.metric).first()["train_score"] <= 1


def test_categories_job_covers_every_record(spark, sf001):
    from riskloom.plans import training as T

    found = {r.fold: r for r in T.cross_validate_categories(spark, sf001).collect()}
    folds = [found[k] for k in range(1, 6)]
    assert len(found) == 6 and found[None].rows == sum(r.rows for r in folds)
    assert found[None].small_rows == sum(r.small_rows for r in folds) < found[None].rows
