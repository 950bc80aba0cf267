"""Written tables and streams: partition pruning, CSV round trips, restart without doubles."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from riskloom.plans import fold_sets
from riskloom.sources import company as C
from riskloom.sources import outputs as O
from riskloom.streaming import monitor, scoring


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_fold_set_read_prunes_partitions(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="fold-sets-", dir="/tmp"), "sets")
    fold_sets.write_fold_sets(fold_sets.held_out_inputs(spark, sf001), path)
    one = fold_sets.read_fold_set(spark, path, fold=2)
    assert "PartitionFilters: [isnotnull(fold" in _plan(one)
    assert one.select("fold").distinct().collect() == [(2,)]
    total = fold_sets.read_fold_set(spark, path).count()
    assert total == fold_sets.held_out_inputs(spark, sf001).count()


def test_submission_csv_round_trip(spark):
    path = tempfile.mkdtemp(prefix="submission-", dir="/tmp")
    a = spark.createDataFrame([(3, 1), (1, 0)], "id long, predict int")
    b = spark.createDataFrame([(2, 1), (3, 0)], "id long, predict int")
    merged = O.merge_submissions([a, b])
    assert [r["id"] for r in merged.collect()] == [1, 2, 3, 3]
    O.write_submission(merged, os.path.join(path, "out"))
    back = O.read_submissions(spark, [os.path.join(path, "out")])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, merged.collect()))


def test_scoring_stream_restart_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = scoring.stream_score_companies(spark, sf001, out_dir=out).count()
    second = scoring.stream_score_companies(spark, sf001, out_dir=out)
    assert second.count() == first
    assert second.select("record_id").distinct().count() == first
    assert second.where(~F.col("decision").isin(0, 1)).count() == 0


def test_monitor_restart_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="monitor-", dir="/tmp")
    a = sorted(map(tuple, monitor.stream_score_monitor(spark, sf001, out_dir=out).collect()))
    b = sorted(map(tuple, monitor.stream_score_monitor(spark, sf001, out_dir=out).collect()))
    assert a == b


def test_monitor_survives_an_interrupted_write(spark, sf001):
    whole = sorted(map(tuple, monitor.stream_score_monitor(spark, sf001).collect()))
    out = tempfile.mkdtemp(prefix="monitor-", dir="/tmp")
    for name in ("rows", "records"):
        # Made-up remains of a write that died before its file was complete.
        os.makedirs(os.path.join(out, name, "batch=0", "attempt=a0", "_temporary", "0"))
    assert sorted(map(tuple, monitor.stream_score_monitor(spark, sf001, out_dir=out).collect())) == whole


def test_small_files_share_a_trigger(spark):
    data, out = (tempfile.mkdtemp(prefix="stream-files-", dir="/tmp") for _ in range(2))
    scores = spark.range(60).select(
        F.lit("fin_lgbm").alias("model_run"), F.col("id").alias("record_id"),
        F.array(F.lit(0.1), F.lit(0.3)).alias("model_probs"), F.lit("2024-05-01").cast("timestamp").alias("scored_at"))
    scores.repartition(12).write.parquet(os.path.join(data, "test_scores.parquet"))
    row, = monitor.stream_score_monitor(spark, data, out_dir=out).collect()
    assert (row["records"], row["high_spread"]) == (60, 60)
    assert os.listdir(os.path.join(out, "checkpoint-rows", "commits")).count("1") == 0


def test_scoring_stream_takes_many_files_at_once(spark, sf001):
    data, out = (tempfile.mkdtemp(prefix="stream-files-", dir="/tmp") for _ in range(2))
    for name in ("model_manifest", "tree_nodes"):
        spark.read.parquet(C.table_path(sf001, name)).write.parquet(C.table_path(data, name))
    spark.read.parquet(C.table_path(sf001, "company_test")).limit(60).repartition(6).write.parquet(
        C.table_path(data, "company_test"))
    assert scoring.stream_score_companies(spark, data, out_dir=out).count() > 50
    assert os.listdir(os.path.join(out, "checkpoint", "commits")).count("1") == 0
