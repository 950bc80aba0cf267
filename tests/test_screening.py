"""Calibration, interactions, screening and decision explanations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import distributions as DI
from riskloom.operators import trees as TR
from riskloom.operators.calibration import monotone_rates
from riskloom.plans import saved_models


def _pooled(y, w):
    """Isotonic regression by merging neighbours one by one."""
    blocks = []
    for value, weight in zip(y, w):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def test_rates_never_fall_and_match_merged_neighbours(spark):
    rng = np.random.default_rng(3)
    score = np.arange(60) / 100
    label, weight = (rng.random(60) < score + 0.2).astype(float), rng.integers(1, 5, 60).astype(float)
    points = [("a", float(s), float(y), float(w)) for s, y, w in zip(score, label, weight)]
    # Made-up group with the curve 0, 0.5, 0.5, 1; a weight of zero does not count.
    points += [("b", 0.1, 0.0, 1.0), ("b", 0.2, 1.0, 1.0), ("b", 0.3, 0.0, 1.0), ("b", 0.4, 1.0, 1.0), ("b", 0.9, 0.0, 0.0)]
    asked = [("a", float(s)) for s in score] + [("b", 0.15), ("b", 0.9), ("c", 0.5)]
    got = monotone_rates(spark.createDataFrame(points, "run string, score double, label double, weight double"),
                         spark.createDataFrame(asked, "run string, score double"), "run")
    rates = {(r["run"], r["score"]): r["rate"] for r in got.collect()}
    assert [rates["a", float(s)] for s in score] == pytest.approx(list(_pooled(label, weight)))
    assert rates["b", 0.15] == pytest.approx(0.25) and rates["b", 0.9] == 1.0
    assert rates["c", 0.5] is None


def test_distance_between_samples(spark):
    values = {"train": [1.0, 1.0, 2.0, float("-inf"), None], "test": [2.0, float("inf"), 3.0, None, None]}
    rows = [("x", d, v) for d, vs in values.items() for v in vs] + [("y", "train", 1.0), ("z", "test", None)]
    long = spark.createDataFrame(rows, "feature string, dataset string, value double")
    got = {r["feature"]: tuple(r)[1:] for r in DI.distribution_distance(
        long, ["feature"], F.col("dataset") == "train", F.col("dataset") == "test").collect()}
    assert got["x"] == pytest.approx((0.2, 0.4, 0.75))
    assert got["y"] == (0.0, None, None) and got["z"] == (None, 1.0, None)


def test_decision_explanations_add_up_in_one_or_several_batches(spark, sf001):
    parts = saved_models.explain_decisions(spark, sf001).groupBy("record_id").agg(
        (F.sum("phi") + F.first("base_value")).alias("margin"))
    scored = saved_models.rescore_saved_models(spark, sf001).where(F.col("dataset") == "test") \
        .groupBy("record_id").agg(F.avg("margin").alias("mean"))
    both = parts.join(scored, "record_id", "full")
    assert both.where(F.col("margin").isNull() | F.col("mean").isNull()
                      | (F.abs(F.col("margin") - F.col("mean")) > 1e-9)).count() == 0

    def tree(threshold):
        return TR.Tree(np.array([1, -1, -1]), np.array([2, -1, -1]), np.array([0, -1, -1]),
                       np.array([threshold, np.nan, np.nan]), np.array([True, False, False]),
                       np.array([0.0, -1.0, 2.0]), np.array([10.0, 6.0, 4.0]))

    def model(number, base, *thresholds):
        return TR.TreeModel(number, ["x", "unused"], base, [tree(t) for t in thresholds])

    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [None, 2.0]), (3, [float("inf"), None])],
                                 "record_id long, features array<double>")
    whole = TR.explain_ensemble(rows, [{1: model(1, 0.1, 0.0, 1.0), 2: model(2, 0.2, 0.7)}])
    split = TR.explain_ensemble(rows, [{1: model(1, 0.1, 0.0)}, {1: model(1, 0.0, 1.0), 2: model(2, 0.2, 0.7)}])
    columns = ["record_id", "phi", "base_value", "probability"]
    one, two = ([tuple(r) for r in df.select(*columns).orderBy("record_id").collect()] for df in (whole, split))
    assert len(one) == 3
    for a, b in zip(one, two):
        assert a[1] == pytest.approx(b[1]) and a[1][1] == 0.0
        assert a[2:] == pytest.approx(b[2:])


def test_ranks_made_in_parts_match_whole_columns(spark, monkeypatch):
    monkeypatch.setattr(DI, "RANK_ROWS", 60)
    rng = np.random.default_rng(8)
    size, inf = 400, float("inf")
    # Made-up features: distinct values, many ties, both infinities and gaps, and a constant.
    label = rng.integers(0, 2, size)
    columns = [rng.normal(size=size) + label, rng.integers(-2, 3, size) * 1.0,
               rng.choice([-inf, -1.0, 0.0, 2.5, inf, np.nan], size), np.ones(size)]
    group = np.where(rng.random(size) < 0.7, "a", "b")
    rows = [(str(g), int(y), [None if np.isnan(v) else float(v) for v in x])
            for g, y, x in zip(group, label, zip(*columns))]
    frame = spark.createDataFrame(rows, "group string, label int, features array<double>").repartition(3)
    separation, correlations = DI.rank_features(frame, size)
    separation = {(r["group"], r["position"]): (r["present"], r["auc"]) for r in separation.collect()}
    correlations = {(r["group"], r["position"], r["other"]): r["correlation"] for r in correlations.collect()}
    assert len(separation) == 8 and len(correlations) == 24
    for g in "ab":
        mine, y = group == g, label[group == g]
        ranks = [pd.Series(c[mine]).rank(na_option="top").to_numpy() for c in columns]
        for i, rank in enumerate(ranks):
            bad, good = rank[y == 1], rank[y == 0]
            auc = ((bad[:, None] > good).sum() + (bad[:, None] == good).sum() / 2) / len(bad) / len(good)
            assert separation[g, i] == (np.isfinite(columns[i][mine]).sum() + np.isinf(columns[i][mine]).sum(),
                                        pytest.approx(auc))
            for j in set(range(4)) - {i}:
                expected = None if 3 in (i, j) else pytest.approx(np.corrcoef(rank, ranks[j])[0, 1])
                assert correlations[g, i, j] == expected
