"""Cross-checks between jobs that compute the same thing by different routes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators import duplicates as D
from riskloom.plans.saved_models import rescore_saved_models
from riskloom.streaming.scoring import stream_score_companies


def test_stream_scores_equal_batch_rescoring(spark, sf001):
    batch = (rescore_saved_models(spark, sf001).where(F.col("dataset") == "test")
             .groupBy(S.ID).agg(F.avg("probability").alias("p")))
    out = os.path.join(tempfile.mkdtemp(prefix="stream-", dir="/tmp"), "s")
    stream = stream_score_companies(spark, sf001, out_dir=out)
    joined = stream.join(batch, S.ID, "full_outer")
    assert joined.where(F.col("p").isNull() | F.col("probability").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("p") - F.col("probability")))).first()[0]
    assert worst < 1e-12


def test_a_profile_that_holds_most_rows(spark):
    # Made-up records: four in five share one profile, with missing values.
    rows = [(i, None if i % 5 else i % 3, "x") for i in range(20_000)]
    recs = spark.createDataFrame(rows, "record_id long, a int, b string").repartition(16)
    with_small_partitions = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k"}
    before = {k: spark.conf.get(k) for k in with_small_partitions}
    try:
        for k, v in with_small_partitions.items():
            spark.conf.set(k, v)
        out = D.with_duplicate_groups(recs, ["a", "b"])
        found = out.groupBy("a", "duplicates_group", "group_rows").count().collect()
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = {a: sum(r[1] == a for r in rows) for a in (None, 0, 1, 2)}
    assert {r.a: (r.group_rows, r["count"]) for r in found} == {a: (n, n) for a, n in sizes.items()}
