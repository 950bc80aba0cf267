"""Ingest validation, CSV reading, streamed folders, statistics beside infinities, and plan shapes.

All company rows that the tests build are made up.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators import stats
from riskloom.operators.preprocess import Imputer, OneHotEncoder, RobustScaler
from riskloom.operators.ranking import prefix_sums
from riskloom.operators.stats import distributed_quantiles, most_frequent_values, wide_quantiles
from riskloom.plans import features, preprocess, training
from riskloom.sources import company as C
from riskloom.streaming import monitor, scoring
from tests.test_io_and_streams import _plan


def _deliver(spark, source, folder, change=lambda df: df):
    change(spark.read.parquet(f"{source}/company_train.parquet")).write.parquet(f"{folder}/company_train.parquet")
    spark.read.parquet(f"{source}/company_test.parquet").write.parquet(f"{folder}/company_test.parquet")
    return str(folder)


def test_ingest_publishes_typed_tables(spark, sf001, tmp_path):
    out = features.ingest_company_files(spark, sf001, str(tmp_path / "typed"))
    assert out.schema[S.LABEL].dataType.simpleString() == "int"
    stored = spark.read.parquet(str(tmp_path / "typed"))
    assert stored.count() == out.count() == C.delivered_rows(spark, sf001)
    assert sorted(os.listdir(tmp_path / "typed"))[-2:] == ["dataset=test", "dataset=train"]


@pytest.mark.parametrize("change, error", [
    (lambda df: df.drop("bus_age"), "bus_age"),
    (lambda df: df.withColumn("bus_age", F.col("bus_age").cast("string")), "bus_age"),
    (lambda df: df.withColumn(S.LABEL, F.lit(2)), S.LABEL),
])
def test_ingest_names_the_faulty_column(spark, sf001, tmp_path, change, error):
    with pytest.raises(Exception, match=error):
        features.ingest_company_files(spark, _deliver(spark, sf001, tmp_path, change))


def test_csv_and_parquet_agree(spark, sf001, tmp_path):
    path = str(tmp_path / "company_test.csv")
    table = C.read_company(spark, f"{sf001}/company_test.parquet", False)
    table.write.option("header", True).option("sep", ";").csv(path)
    again = C.read_company_csv(spark, path, False)
    assert table.exceptAll(again).count() == again.exceptAll(table).count() == 0


def test_streams_read_folders_of_files(spark, sf001, tmp_path):
    for name in ("company_test", "test_scores"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("model_manifest", "tree_nodes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = scoring.stream_score_companies(spark, str(tmp_path))
    assert found.count() == C.load_test(spark, sf001).count()
    assert monitor.stream_score_monitor(spark, str(tmp_path)).count() == monitor.stream_score_monitor(spark, sf001).count()


def test_median_beside_infinities(spark):
    inf = float("inf")
    groups = {"a": [-inf, 5.0], "b": [5.0, inf], "c": [-inf, inf], "d": [-inf, 1.0, inf], "e": [-inf, -inf]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, value double")
    found = {r["g"]: r["quantiles"][0] for r in distributed_quantiles(rows, ["g"], [0.5]).collect()}
    assert found == {"a": -inf, "b": inf, "c": None, "d": 1.0, "e": -inf}


def test_quantiles_sort_few_values(spark, monkeypatch):
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=4000), None: rng.integers(-3, 4, 500).astype(float),
              "close": 1 + rng.permutation(777) * 1e-9, "one": np.array([7.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, value double")
    ranked = []
    monkeypatch.setattr(stats, "prefix_sums", lambda df, *rest: ranked.append(df.where("g = 'a'").count()) or prefix_sums(df, *rest))
    probs = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    found = {r["g"]: (r["n"], r["quantiles"]) for r in distributed_quantiles(rows, ["g"], probs).collect()}
    assert found == {g: (len(v), pytest.approx(np.quantile(v, probs).tolist(), abs=1e-15)) for g, v in groups.items()}
    # Only values around the wanted ones are ranked.
    assert 6 <= ranked[0] < 400


def test_quantiles_of_wide_rows_move_no_values(spark):
    rng = np.random.default_rng(4)
    inf, size = float("inf"), 900
    # Made-up columns: distinct values, ties with gaps, close values, infinities, nothing.
    columns = {"a": rng.normal(size=size) * 10.0 ** rng.integers(-9, 9, size),
               "b": np.where(rng.random(size) < 0.3, np.nan, rng.integers(-3, 4, size)),
               "c": 1 + rng.permutation(size) * 1e-13, "d": rng.choice([-inf, 0.0, inf], size), "e": np.full(size, np.nan)}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(4)
    probs = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    found = wide_quantiles(frame, list(columns), probs)
    for name in "abc":
        present = columns[name][~np.isnan(columns[name])]
        assert found[name] == pytest.approx(np.quantile(present, probs).tolist(), rel=1e-15, abs=1e-300)
    assert found["d"] == [-inf, -inf, -inf, 0.0, inf, inf] and found["e"] is None


def test_most_frequent_takes_the_smallest_on_ties(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, None), (2.0, 3.0), (1.0, None), (None, 3.0)], "x double, y double")
    assert {r[0]: r[1] for r in most_frequent_values(df, ["x", "y"]).collect()} == {"x": 1.0, "y": 3.0}


def test_distinct_records_need_no_sorting(spark, sf001):
    assert "SortAggregate" not in _plan(C.load_train(spark, sf001))


def test_rows_to_fit_are_computed_once(spark, sf001):
    # Statistics read staged rows instead of finding distinct records again.
    assert "Exchange" not in _plan(preprocess._fit_rows(spark, sf001))


def test_preprocessed_matrix(spark):
    schema = "dataset string, record_id long, band string, x double, y double"
    rows = spark.createDataFrame([("train", i, "ab"[i % 2], None if i == 3 else float(i), float(i * i)) for i in range(9)], schema)
    got = preprocess.preprocess_matrix(rows, rows, ["band"], ["x"], ["y"])
    filled = Imputer(["x"], "median").fit(rows).transform(rows)
    want = {r["record_id"]: r["x"] for r in RobustScaler(["x"]).fit(filled).transform(filled).collect()}
    names = OneHotEncoder(["band"]).fit(rows).names["band"]
    assert got.columns == ["dataset", "record_id", *names, "x", "y"]
    found = got.collect()
    assert {r["record_id"]: r["x"] for r in found} == want
    assert all(r[names[0]] + r[names[1]] == 1 for r in found)
    ordered = [r["y"] for r in sorted(found, key=lambda r: r["record_id"])]
    assert ordered == sorted(ordered) and ordered[4] == pytest.approx(0)


def test_approximate_quartiles_stay_within_their_rank_error(spark, sf001):
    fit = preprocess._fit_rows(spark, sf001)
    values = {c: sorted(r[0] for r in fit.select(c).collect() if r[0] is not None) for c in ("ar_revenue", "bus_age")}
    for row in preprocess.approx_column_quantiles(spark, sf001, 0.01).where(F.col("column_name").isin(list(values))).collect():
        own = values[row["column_name"]]
        for p, value in ((0.25, row["q25"]), (0.5, row["median"]), (0.75, row["q75"])):
            below, upto = sum(v < value for v in own), sum(v <= value for v in own)
            assert below - 1 <= (p + 0.01) * len(own) and upto + 1 >= (p - 0.01) * len(own)


def test_vectors_of_different_lengths_are_refused(spark, tmp_path):
    rows = [(i, [1.0] * (2 + i % 2), i % 2) for i in range(8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    with pytest.raises(ValueError, match="lengths"):
        training.cross_validate_multiclass(spark, str(tmp_path))
