"""Score company records as they arrive, with the saved tree ensembles.

The stream reads delivered files under a fixed schema, drops repeated
arrivals of a record (state keyed by record id), derives the run's inputs
and appends one decision per record to a Parquet table.  The file sink and
the checkpoint make restarts exactly-once: no record is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators import trees as TR
from riskloom.plans.saved_models import RUN_SEGMENT, input_columns
from riskloom.session import work_dir
from riskloom.sources import company as C
from riskloom.sources import outputs as O


def scoring_stream(spark: SparkSession, source: str, manifest: DataFrame,
                   nodes: DataFrame) -> DataFrame:
    """Streaming frame of (record_id, model_run, probability, decision) for arriving records.

    New files of ``source`` are picked up as they land.
    """
    rows = (spark.readStream.schema(S.company_schema(False)).option("maxBytesPerTrigger", C.TRIGGER_BYTES)
            .parquet(source))
    rows = C.clean_company(rows, with_label=False, table="company stream")
    rows = rows.dropDuplicates([S.ID])
    models = TR.load_models(manifest, nodes)
    meta = manifest.select("model_id", "model_run", "cutoff").collect()  # one row per model
    runs: dict[str, list[int]] = {}
    cutoffs: dict[str, float] = {}
    for r in meta:
        runs.setdefault(r["model_run"], []).append(int(r["model_id"]))
        cutoffs[r["model_run"]] = float(r["cutoff"])
    segment_run = {v: k for k, v in RUN_SEGMENT.items()}
    run_col = F.when(F.col("ar_revenue").isNotNull(), F.lit(segment_run["fin"])) \
        .otherwise(F.lit(segment_run["nofin"]))
    names_by_run = {run: models[ids[0]].feature_names for run, ids in runs.items()}
    all_names = sorted({n for ns in names_by_run.values() for n in ns})
    cols = input_columns(all_names)
    feats = rows.select(S.ID, run_col.alias("model_run"), *[v.alias(k) for k, v in cols.items()])
    arrays = None
    for run, names in names_by_run.items():
        arr = F.array(*[F.col(n) for n in names])
        arrays = F.when(F.col("model_run") == run, arr) if arrays is None \
            else arrays.when(F.col("model_run") == run, arr)
    feats = feats.withColumn("features", arrays)
    return TR.score_ensembles(feats, models, runs, cutoffs)


def stream_score_companies(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Run the scoring stream over the delivered test records until caught up; read the table."""
    base = out_dir or work_dir(spark, "stream-decisions")
    sink = os.path.join(base, "table")
    ckpt = checkpoint or os.path.join(base, "checkpoint")
    stream = scoring_stream(spark, C.stream_path(data_dir, "company_test"),
                            O.read_manifest(spark, data_dir), O.read_tree_nodes(spark, data_dir))
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", ckpt).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)
