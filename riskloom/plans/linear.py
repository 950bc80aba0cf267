"""Cross-validated logistic regressions: penalties, preparation recipes and scores without leakage."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.functions.arith import cutoff_decision
from riskloom.operators import learners as L
from riskloom.operators import metrics as M
from riskloom.operators import splits as SP
from riskloom.operators.linear import Penalty, fit_logistic_models, logistic_probability
from riskloom.operators.preprocess import Imputer, QuantileNormalizer, RobustScaler, StandardScaler
from riskloom.operators.stages import Step
from riskloom.plans.features import has_gap
from riskloom.plans.preprocess import forest_frame
from riskloom.session import materialize, work_dir
from riskloom.sources import company as C
from riskloom.sources import outputs as O

PENALTIES = [Penalty(kind, c) for kind in ("l1", "l2") for c in (1.0, 2.0)]
CUTOFF = 0.06

#: Scored rows (label, probability) and group columns to the groups and one column of scores.
Metric = Callable[[DataFrame, list[str]], DataFrame]


def auc(scored: DataFrame, groups: list[str]) -> DataFrame:
    return M.weighted_auc(scored, groups, "probability", weight=None).select(*groups, "auc")


def log_loss(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Mean negative logarithm of the probability given to the true label."""
    p = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.groupBy(*groups).agg(F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("log_loss"))


def fill_and_scale(inputs: list[str]) -> list[Estimator]:
    """Missing values take the median; then each column is scaled by its quartiles."""
    return [Step.of(Imputer(inputs, "median")), Step.of(RobustScaler(inputs))]


def feature_rows(frame: DataFrame) -> DataFrame:
    """``features`` of all columns that a pipeline made, in order, beside the key and the label."""
    keys = [c for c in ("dataset", "fold") if c in frame.columns]
    inputs = [c for c in frame.columns if c not in (*keys, S.ID, S.LABEL, S.STAFF_RANGE)]
    return frame.select(*keys, S.ID, F.col(S.LABEL).alias("label"), F.array(*inputs).alias("features"))


def prepared_rows(records: DataFrame, inputs: list[str], steps: list[Estimator] | None = None) -> DataFrame:
    """Records with their ``features``, by steps fitted on the training rows; infinities count as 0.

    Rows are staged after each step, so that none is computed again for the next one's statistics.
    """
    frame = materialize(forest_frame(records, inputs))
    for step in fill_and_scale(inputs) if steps is None else steps:
        frame = materialize(step.fit(frame.where("dataset = 'train'")).transform(frame))
    return feature_rows(frame)


def score_by_fold(rows: DataFrame, penalties: list[Penalty], folds: list[int],
                  estimator: Callable[[Penalty], Estimator] | None = None) -> DataFrame:
    """Every record's probability under each setting: training rows by the model that held them out,
    test rows by the mean of all folds' models.

    ``estimator`` makes another MLlib classifier for each setting.
    """
    train = rows.where(F.col("dataset") == "train")
    keys = [F.struct(F.lit(p.kind).alias("penalty"), F.lit(p.c).alias("c")) for p in penalties]
    if estimator is None:
        weights = fit_logistic_models(train, penalties, folds)
        by_model = [[logistic_probability("features", w) for w in mine] for mine in weights]
        own = [reduce(lambda out, kp: out.when(F.col("fold") == kp[0], kp[1]), zip(folds[1:], mine[1:]),
                      F.when(F.col("fold") == folds[0], mine[0])) for mine in by_model]
        mean = [sum(mine[1:], mine[0]) / len(folds) for mine in by_model]
        found = F.array(*[F.struct(k.alias("setting"), F.when(F.col("dataset") == "train", o).otherwise(m)
                                   .alias("probability")) for k, o, m in zip(keys, own, mean)])
        return rows.select("dataset", S.ID, "label", "fold", F.inline(found)).select(
            "dataset", S.ID, "label", "fold", "setting.*", "probability")
    vectors = rows.withColumns({"features": array_to_vector("features"), "label": F.col("label").cast("double")})

    def fit(task):
        setting, key, fold = task
        model = estimator(setting).fit(vectors.where((F.col("dataset") == "train") & (F.col("fold") != fold)))
        scored = L.positive_probability(model, vectors.where((F.col("dataset") == "test") | (F.col("fold") == fold)))
        return scored.select("dataset", S.ID, "label", "fold", key.alias("setting"), "probability_1")

    parts = L.run_parallel([(p, key, k) for p, key in zip(penalties, keys) for k in folds], fit)
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", S.ID, "label", "fold", "setting").agg(
        F.avg("probability_1").alias("probability")).select("dataset", S.ID, "label", "fold", "setting.*", "probability")


def train_logistic_models(spark: SparkSession, data_dir: str, penalties: list[Penalty] = PENALTIES,
                          inputs: list[str] = S.STATEMENT_INPUTS, cutoff: float = CUTOFF,
                          splitter: Callable[[DataFrame], DataFrame] | None = None,
                          estimator: Callable[[Penalty], Estimator] | None = None,
                          metrics: tuple[Metric, ...] = (auc, log_loss), run_dir: str | None = None) -> DataFrame:
    """Held-out scores of each penalty, by fold and for all records (fold NULL).

    Companies with statements are learnt from and scored.  ``splitter`` gives training records
    (record_id, raw features, label) a ``fold``, or passes on a column that they have; by default equal
    profiles share one of five folds.  Decisions on test companies are written under ``run_dir``.
    """
    records = C.load_records(spark, data_dir, where=FX.has_fin())
    train = records.where(F.col("dataset") == "train").select(S.ID, *S.RAW_FEATURES, S.LABEL)
    folds = materialize((splitter or SP.group_kfold)(train).select(S.ID, "fold"))
    rows = materialize(prepared_rows(records, inputs).join(folds, S.ID, "left"))
    names = sorted(r["fold"] for r in folds.select("fold").distinct().collect())  # a few folds
    scored = materialize(score_by_fold(rows, penalties, names, estimator))
    scored.where(F.col("dataset") == "test").select(
        "penalty", "c", F.col(S.ID).alias("id"), cutoff_decision(F.col("probability"), cutoff).alias("predict")) \
        .write.parquet(os.path.join(run_dir or work_dir(spark, "run-logistic"), "decisions"))
    held = scored.where(F.col("dataset") == "train")
    # Each record counts for its fold and, with no fold, for all.
    held = held.withColumn("fold", F.explode(F.array(F.col("fold"), F.lit(None).cast("int"))))
    groups = ["penalty", "c", "fold"]
    report = held.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    for metric in metrics:
        found = metric(held, groups)
        same = reduce(lambda a, b: a & b, (report[g].eqNullSafe(found[g]) for g in groups))
        report = report.join(found, same).select(report["*"], *[found[c] for c in found.columns if c not in groups])
    return report


@dataclass
class Recipe:
    """How a model's rows are prepared; what is not set is as in :func:`train_logistic_models`."""

    name: str
    steps: list[Estimator] | None = None
    #: True keeps only records without a gap in any raw or derived value, False only the others.
    complete: bool | None = None
    splitter: Callable[[DataFrame], DataFrame] | None = None


def standard_recipes(spark: SparkSession, data_dir: str, inputs: list[str] = S.STATEMENT_INPUTS) -> list[Recipe]:
    """The usual recipe, and others that each change one thing."""
    median, scale = fill_and_scale(inputs)
    recorded = O.read_oof_scores(spark, data_dir).where("model_run = 'fin_lgbm'").select(S.ID, "fold")
    return [
        Recipe("base"),
        Recipe("mean_fill", [Step.of(Imputer(inputs, "mean")), scale]),
        Recipe("standard_scale", [median, Step.of(StandardScaler(inputs))]),
        Recipe("normalised", [median, Step.of(QuantileNormalizer(inputs)), scale]),
        Recipe("complete_rows", complete=True),
        Recipe("incomplete_rows", complete=False),
        Recipe("recorded_folds", splitter=lambda train: train.join(recorded, S.ID)),
    ]


def score_recipe(train: DataFrame, recipe: Recipe, inputs: list[str], penalty: Penalty = Penalty("l2")) -> DataFrame:
    """One row: records scored, mean fold AUC, AUC and log-loss over all held-out probabilities."""
    if recipe.complete is not None:
        train = train.where(~has_gap(train) if recipe.complete else has_gap(train))
    folds = materialize((recipe.splitter or SP.group_kfold)(train.select(S.ID, *S.RAW_FEATURES, S.LABEL))
                        .select(S.ID, "fold"))
    # Records without a fold take no part, not even in the statistics.
    own = train.join(folds.select(S.ID), S.ID, "left_semi")
    rows = materialize(prepared_rows(own, inputs, recipe.steps).join(folds, S.ID))
    names = sorted(r["fold"] for r in folds.select("fold").distinct().collect())  # a few folds
    held = materialize(score_by_fold(rows, [penalty], names).withColumn("recipe", F.lit(recipe.name)))
    by_fold = auc(held, ["recipe", "fold"]).groupBy("recipe").agg(
        F.when(F.count("auc") == F.count("*"), F.avg("auc")).alias("cv_score"))
    return (held.groupBy("recipe").agg(F.count("*").alias("rows")).join(by_fold, "recipe")
            .join(auc(held, ["recipe"]).withColumnRenamed("auc", "train_score"), "recipe")
            .join(log_loss(held, ["recipe"]), "recipe"))


def compare_recipes(spark: SparkSession, data_dir: str, recipes: list[Recipe] | None = None,
                    inputs: list[str] = S.STATEMENT_INPUTS) -> DataFrame:
    """Cross-validated scores of a logistic regression under each recipe, on companies with statements."""
    train = materialize(C.load_records(spark, data_dir, test=False, where=FX.has_fin()))
    chosen = standard_recipes(spark, data_dir, inputs) if recipes is None else recipes
    return reduce(DataFrame.unionByName, L.run_parallel(
        chosen, lambda recipe: materialize(score_recipe(train, recipe, inputs)), workers=4))


def score_without_leakage(spark: SparkSession, data_dir: str, inputs: list[str] = S.STATEMENT_INPUTS,
                          penalty: Penalty = Penalty("l2"), run_dir: str | None = None) -> DataFrame:
    """Default probability of every company with statements, by a model that learnt nothing from its fold.

    Equal profiles share a fold.  Filling and scaling values come from the same four folds as the weights and
    are saved with them under ``run_dir``, as one Spark ML pipeline and one row of weights for each fold.
    """
    run_dir = run_dir or work_dir(spark, "run-without-leakage")
    train = C.load_records(spark, data_dir, test=False, where=FX.has_fin())
    folds = SP.balanced_group_kfold(train.select(S.ID, *S.RAW_FEATURES, S.LABEL)).select(S.ID, "fold")
    frame = materialize(forest_frame(train, inputs).drop("dataset").join(folds, S.ID))

    def score(fold: int) -> DataFrame:
        prepared = Pipeline(stages=fill_and_scale(inputs)).fit(frame.where(F.col("fold") != fold))
        prepared.write().save(os.path.join(run_dir, "preparation", f"fold={fold}"))
        rows = materialize(feature_rows(prepared.transform(frame)))
        weights = fit_logistic_models(rows, [penalty], [fold])[0, 0]
        spark.createDataFrame([(fold, weights.tolist())], "fold int, weights array<double>").write.parquet(
            os.path.join(run_dir, "weights", f"part={fold}"))
        return rows.where(F.col("fold") == fold).select(
            S.ID, "fold", F.col("label").alias(S.LABEL), logistic_probability("features", weights).alias("probability"))

    return reduce(DataFrame.unionByName, L.run_parallel(list(range(1, S.N_FOLDS + 1)), score))
