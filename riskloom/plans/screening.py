"""Jobs that judge model inputs without a model: which separate defaults, which repeat others, which drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.operators import distributions as DI
from riskloom.plans.groups import segment_column
from riskloom.sources import company as C

SEGMENT_INPUTS = {"fin": S.STATEMENT_INPUTS, "nofin": S.NO_STATEMENT_INPUTS}
CANDIDATES = S.NUMERIC_RAW + S.DERIVED_NAMES


def _value(name: str) -> F.Column:
    return (FX.derived_column(name) if name in FX.DERIVED_FORMULAS else F.col(name)).cast("double")


def _features(spark: SparkSession, inputs: dict[str, list[str]]) -> DataFrame:
    return spark.createDataFrame([(s, i, n) for s, names in inputs.items() for i, n in enumerate(names)],
                                 "segment string, position int, feature string")


def _long(records: DataFrame, inputs: dict[str, list[str]], *keep: str) -> DataFrame:
    """One row per record and input of its segment: segment, kept columns, position, value."""
    fin, nofin = (F.array(*[_value(n) for n in inputs[segment]]) for segment in ("fin", "nofin"))
    values = fin if inputs["fin"] == inputs["nofin"] else F.when(F.col("segment") == "fin", fin).otherwise(nofin)
    return records.withColumn("segment", segment_column()).select(
        "segment", *keep, F.posexplode(values).alias("position", "value"))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model input of the companies to be scored with the training records.

    Per segment and input: the share of records without a value in either table, and the largest
    difference between the two distribution functions (0: alike, 1: no overlap).
    """
    long = _long(C.load_records(spark, data_dir), SEGMENT_INPUTS, "dataset")
    found = DI.distribution_distance(long, ["segment", "position"],
                                     F.col("dataset") == "train", F.col("dataset") == "test")
    return _features(spark, SEGMENT_INPUTS).join(found, ["segment", "position"], "left").select(
        "segment", "feature", F.col("first_missing").alias("train_missing"),
        F.col("second_missing").alias("test_missing"), "distance")


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each candidate input alone separates defaults, and which better one it repeats.

    ``auc`` ranks companies by the input, missing values lowest.  ``repeats`` is the input with an
    auc farther from 0.5 whose ranks correlate most with this one's.
    """
    keys = ["segment", "position"]
    records = C.load_train(spark, data_dir).select(
        segment_column().alias("group"), F.col(S.LABEL).alias("label"),
        F.array(*[_value(n) for n in CANDIDATES]).alias("features"))
    separation, pairs = (found.withColumnRenamed("group", "segment") for found in DI.rank_features(
        records, C.delivered_rows(spark, data_dir, test=False)))
    # One row per segment and candidate.
    scores = _features(spark, {"fin": CANDIDATES, "nofin": CANDIDATES}).join(separation, keys, "left").withColumn(
        "gap", F.round(F.abs(F.col("auc") - 0.5), 9))
    others = scores.select("segment", F.col("position").alias("other"), F.col("feature").alias("other_feature"),
                           F.col("gap").alias("other_gap"))
    pairs = pairs.where(F.col("correlation").isNotNull())
    better = (F.col("other_gap") > F.col("gap")) | (
        (F.col("other_gap") == F.col("gap")) & (F.col("other_feature") < F.col("feature")))
    closest = pairs.join(scores, keys).join(others, ["segment", "other"]).where(better).groupBy(*keys).agg(
        F.min_by(F.struct(F.col("other_feature").alias("repeats"), "correlation"),
                 F.struct(-F.round(F.abs("correlation"), 9), "other_feature")).alias("closest"))
    return scores.join(closest, keys, "left").select(
        "segment", "feature", F.coalesce("present", F.lit(0)).cast("long").alias("present"), "auc",
        "closest.repeats", "closest.correlation")
