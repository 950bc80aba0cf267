"""Preparation steps as pipeline stages, balanced group folds, and scores without leakage."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskloom.operators import preprocess as PP
from riskloom.operators import splits as SP
from riskloom.operators.stages import Step
from riskloom.plans import linear


def test_a_saved_pipeline_gives_equal_rows(spark):
    rows = spark.createDataFrame([(i, None if i % 4 == 0 else float(i * i), "ab"[i % 2]) for i in range(40)],
                                 "id int, x double, kind string")
    steps = [PP.MissingIndicator(["x"]), PP.Imputer(["x"], "mean"), PP.QuantileNormalizer(["x"], 7),
             PP.StandardScaler(["x"]), PP.OneHotEncoder(["kind"])]
    fitted = Pipeline(stages=[Step.of(s) for s in steps]).fit(rows)
    path = os.path.join(tempfile.mkdtemp(prefix="pipeline-", dir="/tmp"), "model")
    fitted.write().save(path)
    out = fitted.transform(rows)
    assert out.columns == ["id", "x", "kind", "x_missing_flag", "kind_a", "kind_b"]
    assert sorted(PipelineModel.load(path).transform(rows).collect()) == sorted(out.collect())
    mean, deviation = out.select(F.avg("x"), F.stddev_pop("x")).first()
    assert mean == pytest.approx(0, abs=1e-9) and deviation == pytest.approx(1)


def test_group_folds_balance_both_labels(spark):
    # Made-up groups: many small ones, some large, some with both labels.
    rng, rows = random.Random(4), []
    for group in range(700):
        share = rng.choice([0, 0, 0, 0, 1, 0.5])
        rows += [(group, int(rng.random() < share)) for _ in range(rng.choice([1, 1, 1, 2, 3, 30 if group % 50 == 0 else 1]))]
    records = spark.createDataFrame([(i, g, y) for i, (g, y) in enumerate(rows)], "record_id long, a int, default_12m int")
    found = SP.balanced_group_kfold(records, ["a"]).collect()
    assert len(found) == len(rows) and len({(r.a, r.fold) for r in found}) == len({r.a for r in found})
    largest = max(sum(g == k for g, _ in rows) for k in range(0, 700, 50))
    for label in (0, 1):
        sizes = [sum(r.fold == k and r.default_12m == label for r in found) for k in range(1, 6)]
        assert max(sizes) - min(sizes) <= 2 * largest and min(sizes) > 0
    assert {tuple(r) for r in SP.balanced_group_kfold(records.repartition(7), ["a"]).collect()} == {tuple(r) for r in found}


def test_a_record_changes_no_other_probability_of_its_fold(spark, sf001, monkeypatch):
    before = {r.record_id: r for r in linear.score_without_leakage(spark, sf001).collect()}
    changed, folds = next(iter(before)), {i: r.fold for i, r in before.items()}
    kept = spark.createDataFrame(list(folds.items()), "record_id long, fold int")
    load = linear.C.load_records

    def altered(*args, **kwargs):
        return load(*args, **kwargs).withColumn("ul_capital_sum", F.when(
            F.col("record_id") == changed, 1e9).otherwise(F.col("ul_capital_sum")))

    monkeypatch.setattr(linear.C, "load_records", altered)
    monkeypatch.setattr(linear.SP, "balanced_group_kfold", lambda train: train.join(kept, "record_id"))
    after = {r.record_id: r for r in linear.score_without_leakage(spark, sf001).collect()}
    same_fold = [i for i in before if folds[i] == folds[changed] and i != changed]
    assert all(after[i].probability == pytest.approx(before[i].probability, abs=1e-12) for i in same_fold)
    assert any(abs(after[i].probability - before[i].probability) > 1e-9 for i in before if folds[i] != folds[changed])


def test_recipes_differ_in_one_thing(spark, sf001):
    chosen = [r for r in linear.standard_recipes(spark, sf001) if r.name in ("base", "normalised", "complete_rows", "incomplete_rows")]
    found = {r.recipe: r for r in linear.compare_recipes(spark, sf001, chosen).collect()}
    assert len(found) == 4 and found["base"].rows == found["normalised"].rows
    assert found["base"].rows == found["complete_rows"].rows + found["incomplete_rows"].rows
