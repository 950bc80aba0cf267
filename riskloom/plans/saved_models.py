"""Jobs that score and explain the saved tree ensembles listed in the model catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.functions.arith import cutoff_decision, null_if_nan, replace_infinite, round_half_even
from riskloom.operators import trees as TR
from riskloom.plans.groups import segment_column
from riskloom.session import work_dir
from riskloom.sources import company as C
from riskloom.sources import outputs as O

RUN_SEGMENT = {"fin_lgbm": "fin", "nofin_lgbm": "nofin"}


def input_columns(names: list[str], inf_value: float | None = None) -> dict[str, F.Column]:
    """Model-input expressions by name: raw or derived, optional infinity fill, rounded."""
    known = set(S.RAW_FEATURES) | set(FX.DERIVED_FORMULAS)
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"model input(s) not computable: {', '.join(unknown)}")
    out = {}
    for n in names:
        c = FX.derived_column(n) if n in FX.DERIVED_FORMULAS else F.col(n)
        if inf_value is not None:
            c = replace_infinite(c, inf_value)
        out[n] = round_half_even(c.cast("double"), 6)
    return out


def _manifest_names(manifest: DataFrame) -> list[str]:
    # The catalogue lists models, not records: its distinct input names are few.
    rows = manifest.select(F.explode("feature_names").alias("n")).distinct().collect()
    return sorted(r["n"] for r in rows)


def held_out_rows(spark: SparkSession, data_dir: str, manifest: DataFrame) -> DataFrame:
    """(model_id, record_id) for every training record each model held out."""
    oof = O.read_oof_scores(spark, data_dir).select("model_run", S.ID, "fold")
    models = manifest.select("model_id", "model_run", "fold", "feature_names")
    # One catalogue row per model: broadcast.
    return oof.join(F.broadcast(models), ["model_run", "fold"], "inner")


def model_feature_rows(records: DataFrame, pairs: DataFrame, names: list[str],
                       inf_value: float | None, manifest: DataFrame) -> DataFrame:
    """Join (model, record) pairs to records and build each model's ordered input array.

    Models sharing one input list share one ``array(...)`` expression, picked by
    an integer list id: plain generated code, no per-row lookups.
    """
    cols = input_columns(names, inf_value)
    feats = records.select(S.ID, *[v.alias(k) for k, v in cols.items()])
    lists: dict[tuple, int] = {}
    ids = []
    for r in manifest.select("model_id", "feature_names").collect():  # one row per model
        key = tuple(r["feature_names"])
        lists.setdefault(key, len(lists))
        ids.append((int(r["model_id"]), lists[key]))
    spark = records.sparkSession
    list_of = spark.createDataFrame(ids, "model_id long, __list int")
    j = pairs.join(F.broadcast(list_of), "model_id").join(feats, S.ID, "inner")
    arr = None
    for key, idx in lists.items():
        value = F.array(*[F.col(n) for n in key])
        arr = F.when(F.col("__list") == idx, value) if arr is None \
            else arr.when(F.col("__list") == idx, value)
    return j.withColumn("features", arr).drop("__list")


def rescore_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out and test margins and probabilities recomputed from the saved trees."""
    manifest = O.read_manifest(spark, data_dir)
    nodes = O.read_tree_nodes(spark, data_dir)
    train = C.load_train(spark, data_dir)
    test = C.load_test(spark, data_dir).withColumn("segment", segment_column())
    oof = O.read_oof_scores(spark, data_dir)
    groups: dict[tuple, dict[int, int]] = {}
    for r in manifest.collect():  # one row per model
        groups.setdefault((r["model_run"], tuple(r["feature_names"])), {})[r["model_id"]] = r["fold"]
    out = None
    for (run, names), folds in groups.items():
        features = F.array(*input_columns(list(names)).values()).alias("features")
        held = oof.where(F.col("model_run") == run).select(S.ID, "fold")
        rows = train.join(held, S.ID).select(F.lit("train").alias("dataset"), S.ID, "fold", features) \
            .unionByName(test.where(F.col("segment") == RUN_SEGMENT[run]).select(
                F.lit("test").alias("dataset"), S.ID, F.lit(None).cast("int").alias("fold"), features))
        part = TR.score_fold_models(rows, folds, TR.load_batches(
            manifest.where(F.col("model_id").isin(list(folds))), nodes))
        out = part if out is None else out.unionByName(part)
    return out


def explain_saved_models(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Exact TreeSHAP attributions of every model on the training records it held out.

    Inputs as the explanation view uses them: infinities set to 0, rounded to
    6 decimals.  The reported base value is the expected margin, so
    ``base_value + sum(phi)`` equals each record's margin.  The table is written
    to ``out_dir``, or to a fresh folder, and read back.
    """
    manifest = O.read_manifest(spark, data_dir)
    held = held_out_rows(spark, data_dir, manifest).select("model_id", S.ID)
    rows = model_feature_rows(C.load_train(spark, data_dir), held, _manifest_names(manifest), 0.0, manifest)
    out = TR.explain_batches(rows, TR.load_batches(manifest, O.read_tree_nodes(spark, data_dir)))
    path = out_dir or work_dir(spark, "attributions")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def explain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each company to be scored is decided as it is: every input's push on the ensemble's margin.

    One row per record and model input.  ``base_value`` plus a record's ``phi`` is its mean margin
    over the models of its run; a missing input has no value, but may have a contribution.
    """
    manifest, nodes = O.read_manifest(spark, data_dir), O.read_tree_nodes(spark, data_dir)
    test = C.load_test(spark, data_dir).withColumn("segment", segment_column())
    out = None
    for run in manifest.groupBy("model_run").agg(  # one row per run
            F.first("feature_names").alias("names"), F.max("cutoff").alias("cutoff")).collect():
        rows = test.where(F.col("segment") == RUN_SEGMENT[run["model_run"]]).select(
            S.ID, F.array(*input_columns(list(run["names"])).values()).alias("features"))
        explained = TR.explain_ensemble(rows, TR.load_batches(
            manifest.where(F.col("model_run") == run["model_run"]), nodes))
        names = F.array(*[F.lit(n) for n in run["names"]])
        part = explained.select(
            S.ID, F.lit(run["model_run"]).alias("model_run"), "base_value",
            cutoff_decision(F.col("probability"), run["cutoff"]).alias("predict"),
            F.inline(F.arrays_zip(names.alias("feature"), F.col("features").alias("value"), "phi"))).select(
            S.ID, "model_run", "feature", null_if_nan(F.col("value")).alias("value"), "phi", "base_value", "predict")
        out = part if out is None else out.unionByName(part)
    return out
