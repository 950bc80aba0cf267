"""Golden cases for scalar semantics, fitted statistics and metrics."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from riskloom.functions.arith import cutoff_decision, ieee_divide, replace_infinite, round_half_even
from riskloom.functions.normal import inverse_normal_cdf
from riskloom.operators import duplicates as D
from riskloom.operators import metrics as M
from riskloom.operators import preprocess as PP


def test_ieee_division(spark):
    rows = [(6.0, 3.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 0.0), (5.0, None)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r[0] for r in df.select(ieee_divide(F.col("n"), F.col("d"))).collect()]
    assert got == [2.0, float("inf"), float("-inf"), None, None, None]


def test_rounding_infinity_and_cutoff(spark):
    df = spark.createDataFrame([(0.0000025,), (1.0000005,), (0.0001255,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == \
        [0.000002, 1.000001, 0.000125]
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (None,), (1.0,)], "x double")
    assert [r[0] for r in df.select(replace_infinite(F.col("x"), 0.0)).collect()] == \
        [0.0, 0.0, None, 1.0]
    df = spark.createDataFrame([(0.05,), (0.0501,), (None,)], "p double")
    assert [r[0] for r in df.select(cutoff_decision(F.col("p"), 0.05)).collect()] == [0, 1, None]


def test_inverse_normal_matches_stdlib(spark):
    ps = [1e-7, 0.001, 0.02, 0.3, 0.5, 0.7, 0.975, 0.999999, 1 - 1e-7]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(inverse_normal_cdf(F.col("p"))).collect()]
    want = [statistics.NormalDist().inv_cdf(p) for p in ps]
    assert got == pytest.approx(want, abs=1e-12)


def test_keep_last_and_groups(spark):
    rows = [(0, 5.0, 1.0, 0), (1, 5.0, 1.0, 1), (2, None, 2.0, 0), (3, -1.0, 2.0, 1),
            (4, 2.0, 3.0, 0)]
    df = spark.createDataFrame(rows, "record_id long, a double, b double, default_12m int")
    kept = sorted(r["record_id"] for r in D.keep_last(df, ["a", "b"]).collect())
    assert kept == [1, 2, 3, 4]
    groups = D.with_duplicate_groups(df, ["a", "b"])
    got = {r["record_id"]: r["duplicates_group"] for r in groups.collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_impute_then_robust_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,), (100.0,)], "x double")
    imp = PP.Imputer(["x"], "median").fit(df)
    assert imp.fill["x"] == 3.0
    filled = imp.transform(df)
    scaler = PP.RobustScaler(["x"]).fit(filled)
    assert (scaler.q25["x"], scaler.center["x"], scaler.q75["x"]) == (2.0, 3.0, 4.0)
    got = [r[0] for r in scaler.transform(filled).collect()]
    assert got == [-1.0, -0.5, 0.0, 0.5, 48.5]


def test_quantile_normalize_golden(spark):
    fit = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (4.0,), (100.0,)], "x double")
    model = PP.QuantileNormalizer(["x"]).fit(fit)
    apply = spark.createDataFrame([(v,) for v in (0.0, 2.0, 3.0, 4.0, 52.0, 100.0)], "x double")
    got = [r[0] for r in model.transform(apply).collect()]
    want = [-5.199338, -0.318639, 0.318639, 0.674490, 1.150349, 5.199338]
    assert got == pytest.approx(want, abs=1e-6)


def test_one_hot_names_and_unseen(spark):
    fit = spark.createDataFrame([("[1-100]",), ("(100-500]",), ("> 500",)], "s string")
    model = PP.OneHotEncoder(["s"]).fit(fit)
    assert model.names["s"] == ["s_100-500", "s_500", "s_1-100"]
    rows = spark.createDataFrame([("> 500",), ("huge",)], "s string")
    got = [tuple(r) for r in model.transform(rows).drop("s").collect()]
    assert got == [(0.0, 1.0, 0.0), (0.0, 0.0, 0.0)]


def _metric_rows(spark, weights=None):
    labels = [0, 0, 0, 0, 0, 1, 1, 1]
    scores = [.01, .02, .05, .2, .4, .05, .4, .9]
    weights = weights or [1.0] * 8
    return spark.createDataFrame(list(zip(labels, scores, weights)),
                                 "label int, score double, weight double")


def test_decision_metrics_golden(spark):
    df = _metric_rows(spark).withColumn("decision", cutoff_decision(F.col("score"), 0.05))
    r = M.decision_metrics(df, []).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 2, 1, 3)
    assert r.accuracy == 0.625
    assert r.balanced_accuracy == pytest.approx(0.633333, abs=1e-6)
    assert r.decision_auc == r.balanced_accuracy
    assert (r.precision, r.recall, r.f1) == pytest.approx((0.5, 0.666667, 0.571429), abs=1e-6)


def test_auc_golden(spark):
    r = M.weighted_auc(_metric_rows(spark), []).first()
    assert r.auc == pytest.approx(0.8)
    w = [1, 1, 2, 1, 1, 3, 1, 1]
    r = M.weighted_auc(_metric_rows(spark, [float(x) for x in w]), []).first()
    assert r.auc == pytest.approx(0.683333, abs=1e-6)
    b = M.binned_auc(_metric_rows(spark, [float(x) for x in w]), []).first()
    assert abs(b.auc - r.auc) <= 0.002


def test_population_deviation(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([.70, .72, .74, .76, .78])],
                               "fold int, auc double").withColumn("g", F.lit(1))
    r = M.cv_summary(df, ["g"]).first()
    assert (r.cv_mean, r.cv_std) == (0.74, 0.02828)
