"""Monitor delivered test scores per run and scoring day as they stream in.

Two complete-mode aggregations run over the stream: row-level totals after
dropping identical repeated rows, and distinct records per run and day.
Late rows simply update the totals of their own day.  Each trigger writes
the small per-day result table as one file in a new folder below
``batch=<id>``.  A batch replayed after a restart writes again, beside whatever
an interrupted write left, so nothing is removed, lost or counted twice.  Readers
take one complete file of the latest batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.metrics import array_mean, array_spread
from riskloom.session import work_dir
from riskloom.sources.company import TRIGGER_BYTES, stream_path

TEST_SCORES_SCHEMA = ("model_run string, record_id long, model_probs array<double>, "
                      "scored_at timestamp")


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per run and day.  A single file appears whole or not at all.
        batch.coalesce(1).write.parquet(os.path.join(path, f"batch={batch_id}", f"attempt=a{uuid.uuid4().hex}"))
    return write


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The result table written by the most recent trigger."""
    df = spark.read.parquet(path)
    last = df.agg(F.max(F.struct("batch", "attempt"))).first()[0]
    if last is None:
        return df.drop("batch", "attempt")
    return df.where((F.col("batch") == last["batch"]) & (F.col("attempt") == last["attempt"])).drop("batch", "attempt")


def stream_score_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         spread_limit: float = 0.1) -> DataFrame:
    """Records, mean probability and high-spread rows per run and UTC scoring day."""
    base = out_dir or work_dir(spark, "stream-monitor")
    src = (spark.readStream.schema(TEST_SCORES_SCHEMA).option("maxBytesPerTrigger", TRIGGER_BYTES)
           .parquet(stream_path(data_dir, "test_scores"))
           .withColumn("day", F.to_date("scored_at")))
    rows = (src.dropDuplicates(["model_run", "record_id", "scored_at"])
            .groupBy("model_run", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(array_mean(F.col("model_probs"))).alias("prob_sum"),
                 F.count_if(array_spread(F.col("model_probs")) > spread_limit).alias("high_spread")))
    records = (src.dropDuplicates(["model_run", "day", "record_id"])
               .groupBy("model_run", "day").agg(F.count(F.lit(1)).alias("records")))
    queries = []
    for name, frame in (("rows", rows), ("records", records)):
        queries.append(frame.writeStream.outputMode("complete")
                       .foreachBatch(_write_batch(os.path.join(base, name)))
                       .option("checkpointLocation", os.path.join(base, f"checkpoint-{name}"))
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()
    a = latest_batch(spark, os.path.join(base, "rows"))
    b = latest_batch(spark, os.path.join(base, "records"))
    return a.join(b, ["model_run", "day"]).select(
        "model_run", "day", F.col("records").cast("long"),
        (F.col("prob_sum") / F.col("rows")).alias("mean_probability"),
        F.col("high_spread").cast("long"))
