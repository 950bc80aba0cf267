"""Training jobs: single fits, hold-out check, cross-validation and the scoring presets.

A preset run reads both company tables, derives features and duplicate
groups, selects its segment, fits (or loads) one model per fold and seed,
scores held-out and test records, reports cross-validated quality and writes
its submission, fold sets, model manifest and feature tables under a run
folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.functions.arith import cutoff_decision, replace_infinite
from riskloom.operators import boosting as B
from riskloom.operators import learners as L
from riskloom.operators import metrics as M
from riskloom.operators import splits as SP
from riskloom.operators import trees as TR
from riskloom.operators.preprocess import Imputer
from riskloom.plans import preprocess as PRE
from riskloom.plans.features import model_inputs
from riskloom.plans.groups import feature_table, segment_column
from riskloom.session import materialize, work_dir
from riskloom.sources import company as C
from riskloom.sources import outputs as O


@dataclass
class Preset:
    name: str
    segment: str                      # 'fin' or 'nofin'
    inputs: list[str]
    cutoff: float
    learner: str = "boosting"         # or 'forest'
    boosting: B.BoostingParams = field(default_factory=B.BoostingParams)
    #: Inputs that are categories; boosted trees may send any set of them to either side.
    categorical: list[str] = field(default_factory=list)
    seeds: list[int] = field(default_factory=lambda: list(S.TRAIN_SEEDS))
    n_folds: int = S.N_FOLDS
    holdout_size: float = 0.2
    #: Records matching this predicate leave training only; they are still held out and scored.
    exclude: object = None
    #: Optional fit-weight column of the records (evaluation stays unweighted).
    fit_weight: str | None = None
    #: Any MLlib classifier by seed, fitted on median-filled inputs (learner 'estimator').
    estimator: Callable[[int], Estimator] | None = None
    #: Training records (record_id, raw features, label) to (record_id, fold); default: duplicate
    #: groups kept whole.
    splitter: Callable[[DataFrame], DataFrame] | None = None
    #: Scored rows (fold, probability, label, weight) and group columns to groups and ``score``;
    #: default: area under the ROC curve.
    metric: Callable[[DataFrame, list[str]], DataFrame] | None = None


STATEMENTS = Preset("fin_lgbm", "fin", S.STATEMENT_INPUTS, S.STATEMENTS_CUTOFF)
NO_STATEMENTS = Preset("nofin_lgbm", "nofin", S.NO_STATEMENT_INPUTS, S.NO_STATEMENTS_CUTOFF)
BASELINE = Preset("fin_lgbm_baseline", "fin", S.STATEMENT_INPUTS, S.BASELINE_CUTOFF)
FOREST_PRESET = Preset("fin_forest", "fin", S.FOREST_CONTINUOUS, S.FOREST_CUTOFF, learner="forest")


# ------------------------------------------------------------------ inputs
def segment_records(spark: SparkSession, data_dir: str, segment: str) -> DataFrame:
    """Distinct records of both tables in one segment, with raw features and label."""
    wanted = FX.has_fin() if segment == "fin" else FX.no_fin()
    return C.load_records(spark, data_dir, where=wanted).withColumn("segment", segment_column())


def design_matrix(records: DataFrame, preset: Preset, fit_rows: DataFrame | None = None) -> DataFrame:
    """dataset, record_id, label and the ``features`` of a preset: an array for boosting, else a vector."""
    if preset.learner == "forest":
        fit = PRE.forest_frame(fit_rows if fit_rows is not None
                               else records.where(F.col("dataset") == "train"))
        mat = PRE.preprocess_matrix(fit, PRE.forest_frame(records), [S.STAFF_RANGE],
                                    S.FOREST_CONTINUOUS,
                                    categories={S.STAFF_RANGE: list(S.STAFF_CODES)})
        labels = _training_flags(records, preset).select("dataset", S.ID, S.LABEL, "__excluded",
                                                         "__fit_w")
        mat = mat.join(labels, ["dataset", S.ID])
        cols = [c for c in mat.columns
                if c not in ("dataset", S.ID, S.LABEL, "__excluded", "__fit_w")]
        return L.assemble(mat, cols, S.LABEL).select(
            "dataset", S.ID, "label", "features", "__excluded", "__fit_w")
    extra = _training_flags(preset_inputs(records, preset), preset)
    if preset.learner == "estimator":
        finite = extra.withColumns({c: replace_infinite(F.col(c), 0.0) for c in preset.inputs})
        fill = Imputer(preset.inputs, "median").fit(finite.where(F.col("dataset") == "train"))
        return L.assemble(fill.transform(finite), preset.inputs, S.LABEL).select(
            "dataset", S.ID, "label", "features", "__excluded", "__fit_w")
    return extra.select("dataset", S.ID, F.col(S.LABEL).cast("double").alias("label"),
                        F.array(*preset.inputs).alias("features"), "__excluded", "__fit_w")


def preset_inputs(records: DataFrame, preset: Preset) -> DataFrame:
    """Records with a preset's inputs in the form that its models take, categories as numbers."""
    numeric = [c for c in preset.inputs if c not in preset.categorical]
    return model_inputs(records, numeric).withColumns(
        {c: B.category_code(F.col(c)) for c in preset.categorical})


def _training_flags(df: DataFrame, preset: Preset) -> DataFrame:
    excluded = F.lit(False) if preset.exclude is None else F.coalesce(preset.exclude, F.lit(False))
    weight = F.lit(1.0) if not preset.fit_weight else \
        F.coalesce(F.col(preset.fit_weight).cast("double"), F.lit(1.0))
    return df.withColumns({"__excluded": excluded, "__fit_w": weight})


def assign_folds(records: DataFrame, preset: Preset) -> DataFrame:
    """(record_id, fold) of the training records by the preset's splitter."""
    train = records.where(F.col("dataset") == "train").select(S.ID, *S.RAW_FEATURES, S.LABEL)
    if preset.splitter:
        return preset.splitter(train).select(S.ID, "fold")
    return SP.group_kfold(train.drop(S.LABEL), n_folds=preset.n_folds).select(S.ID, "fold")


# ------------------------------------------------------------- single fits
def _fit_one(preset: Preset, train: DataFrame, seed: int):
    estimator = preset.estimator(seed) if preset.estimator else L.random_forest(
        seed, S.FOREST["num_trees"], S.FOREST["max_depth"], S.FOREST["impurity"])
    if preset.fit_weight:
        estimator = estimator.setWeightCol("__fit_w")
    return estimator.fit(train)


def _boosting_rows(mat: DataFrame, fold: F.Column) -> DataFrame:
    """The training rows of a matrix as boosted models learn from them."""
    return mat.where(F.col("dataset") == "train").select(
        F.col(S.ID).alias("id"), "label", F.when(F.col("__excluded"), 0.0).otherwise(F.col("__fit_w")).alias("weight"),
        fold.cast("int").alias("fold"), "features")


def _score_one(spark: SparkSession, rows: DataFrame, fitted: B.FittedBooster, names: list[str]) -> DataFrame:
    """``rows`` (dataset, record_id, features) with the probabilities of one boosted model."""
    nodes = spark.createDataFrame(fitted.nodes.assign(model_id=1)[_NODE_COLUMNS], B.NODE_SCHEMA)
    model = spark.createDataFrame([(1, names, fitted.base_value, fitted.best_iteration)],
                                  "model_id long, feature_names array<string>, base_value double, best_iteration int")
    return TR.score_rows(rows.withColumn("model_id", F.lit(1).cast("long")), TR.load_models(model, nodes))


def fit_boosted_trees(spark: SparkSession, data_dir: str, trees: int = 300,
                      seed: int = S.TRAIN_SEEDS[0]) -> DataFrame:
    """300 boosted trees on the statements segment; test probabilities."""
    mat = materialize(design_matrix(segment_records(spark, data_dir, "fin"), STATEMENTS))
    params = replace(STATEMENTS.boosting, max_trees=trees, patience=None)
    fitted, = B.fit_boosters(_boosting_rows(mat, F.lit(0)), [B.Booster(0, params, seed)], STATEMENTS.inputs)
    test = mat.where(F.col("dataset") == "test")
    return _score_one(spark, test, fitted, STATEMENTS.inputs).select(S.ID, "probability")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statements-segment test records with the fitted booster (positive-class probability)."""
    return fit_boosted_trees(spark, data_dir)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest preset's random forest on preprocessed inputs; test probabilities."""
    mat = L.fit_ready(design_matrix(segment_records(spark, data_dir, "fin"), FOREST_PRESET),
                      C.delivered_rows(spark, data_dir))
    model = _fit_one(FOREST_PRESET, mat.where(F.col("dataset") == "train"), S.TRAIN_SEEDS[0])
    return L.positive_probability(model, mat.where(F.col("dataset") == "test")).select(
        S.ID, F.col("probability_1").alias("probability"))


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression on median-filled no-statements inputs; one row per term."""
    train = C.load_train(spark, data_dir, where=FX.no_fin()).select(S.ID, S.LABEL,
                                                                     *S.NO_STATEMENT_INPUTS)
    filled = Imputer(S.NO_STATEMENT_INPUTS, "median").fit(train).transform(train)
    mat = materialize(L.assemble(filled, S.NO_STATEMENT_INPUTS, S.LABEL))
    n = mat.count()
    model = L.l2_logistic(n, c).fit(mat)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(S.NO_STATEMENT_INPUTS, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def holdout_evaluate(spark: SparkSession, data_dir: str, preset: Preset = STATEMENTS,
                     seed: int = S.FOLD_SEED) -> DataFrame:
    """Fit on a stratified 80%, early-stop and score on the held-out 20%, decision metrics."""
    mat = design_matrix(segment_records(spark, data_dir, preset.segment), preset)
    train = mat.where(F.col("dataset") == "train").withColumn(S.LABEL, F.col("label"))
    split = L.fit_ready(SP.stratified_holdout(train, preset.holdout_size, seed),
                        C.delivered_rows(spark, data_dir))
    held = split.where("holdout")
    if preset.learner == "boosting":
        booster = B.Booster(0, preset.boosting, preset.seeds[0], held_out=1)
        fitted, = B.fit_boosters(_boosting_rows(split, F.col("holdout")), [booster], preset.inputs, preset.categorical)
        scored = _score_one(spark, held, fitted, preset.inputs).withColumnRenamed("probability", "probability_1") \
            .join(held.select(S.ID, "label"), S.ID)
    else:
        scored = L.positive_probability(_fit_one(preset, split.where(~F.col("holdout")), preset.seeds[0]), held)
    scored = scored.withColumn("decision", cutoff_decision(F.col("probability_1"), preset.cutoff))
    out = M.decision_metrics(scored, [], label="label", decision="decision")
    return out.select(*[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")],
                      "accuracy", "balanced_accuracy", "decision_auc", "precision", "recall", "f1")


# --------------------------------------------------------- cross-validation
@dataclass
class CVResult:
    oof: DataFrame          # seed, record_id, fold, probability
    test: DataFrame         # seed, fold, record_id, probability
    manifest: list          # (seed, fold, best_iteration, rounds_run, path)
    folds: DataFrame        # record_id, fold


def cross_validate_preset(spark: SparkSession, data_dir: str, preset: Preset,
                          run_dir: str | None = None,
                          saved: tuple[DataFrame, DataFrame] | None = None) -> CVResult:
    """Fit one model per seed and fold, and score held-out and test records.

    Models already saved under ``run_dir`` are loaded.  So are those of an
    earlier run given by ``saved``: its catalogue and its tree nodes.
    """
    recs = segment_records(spark, data_dir, preset.segment)
    folds = materialize(assign_folds(recs, preset))
    run_dir = run_dir or work_dir(spark, f"run-{preset.name}")
    mat = L.fit_ready(design_matrix(recs, preset).join(folds, S.ID, "left"),
                      C.delivered_rows(spark, data_dir))
    if preset.learner == "boosting":
        rows = _boosted_models(spark, mat, [(preset, run_dir)], saved)[0]
        return _score_boosted(spark, recs, folds, preset, run_dir, rows, saved)
    return _cv_estimator(spark, mat, folds, preset, run_dir)


def _cv_estimator(spark, mat, folds, preset, run_dir) -> CVResult:
    train = mat.where(F.col("dataset") == "train")
    test = mat.where(F.col("dataset") == "test")
    tasks = [(seed, k) for seed in preset.seeds for k in range(1, preset.n_folds + 1)]

    def fit(task):
        seed, k = task
        saved = _read_meta(spark, run_dir, seed, k)
        if saved is None:
            path = _attempt(run_dir, seed, k)
            PipelineModel([_fit_one(preset, _fit_rows(train, k), seed)]).write().save(path)
            trees = S.FOREST["num_trees"] if preset.learner == "forest" else 1
            saved = (trees, trees, path)
            _write_meta(spark, run_dir, seed, k, saved)
        model = PipelineModel.load(saved[2]).stages[0]
        held = L.positive_probability(model, train.where(F.col("fold") == k)).select(
            F.lit(seed).alias("seed"), S.ID, "fold", F.col("probability_1").alias("probability"))
        tst = L.positive_probability(model, test).select(
            F.lit(seed).alias("seed"), F.lit(k).alias("fold"), S.ID,
            F.col("probability_1").alias("probability"))
        return (seed, k, *saved), held, tst

    results = L.run_parallel(tasks, fit)
    oof, tst = results[0][1], results[0][2]
    for _, h, t in results[1:]:
        oof, tst = oof.unionByName(h), tst.unionByName(t)
    return CVResult(materialize(oof), materialize(tst), [r[0] for r in results], folds)


CATALOGUE_SCHEMA = ("model_id long, model_run string, seed int, fold int, "
                    "feature_names array<string>, cutoff double, learning_rate double, "
                    "max_depth int, best_iteration int, rounds_run int, base_value double, "
                    "path string")


_CATALOGUE_COLUMNS = [c.split()[0] for c in CATALOGUE_SCHEMA.split(", ")]
_NODE_COLUMNS = [c.split()[0] for c in B.NODE_SCHEMA.split(", ")]


def _catalogue(spark: SparkSession, run_dir: str) -> dict[tuple[int, int], dict]:
    """Models saved under a run folder, by seed and fold."""
    try:
        listed = spark.read.schema(CATALOGUE_SCHEMA).parquet(os.path.join(run_dir, "model_manifest")).collect()
    except AnalysisException:
        return {}
    return {(r["seed"], r["fold"]): r.asDict() for r in listed}


def _boosted_models(spark, mat, runs: list[tuple[Preset, str]], saved=None) -> list[list[tuple]]:
    """Catalogue rows of every run's fold-seed models; those not saved yet are fitted together.

    Trees are saved as node tables, one folder for each model.  The catalogue is written last: what a
    stopped attempt left counts for nothing.
    """
    given = {} if saved is None else {(r["model_run"], r["seed"], r["fold"]): r.asDict() for r in saved[0].collect()}
    found, wanted = [], []
    for at, (preset, run_dir) in enumerate(runs):
        known = _catalogue(spark, run_dir)
        found.append([])
        for seed in preset.seeds:
            for k in range(1, preset.n_folds + 1):
                old = given.get((preset.name, seed, k)) or known.get((seed, k))
                if old:
                    found[at].append(tuple(old.get(c, old["best_iteration"]) for c in _CATALOGUE_COLUMNS))
                else:
                    wanted.append((at, B.Booster(len(wanted), preset.boosting, seed, held_out=k)))
    if not wanted:
        return found
    base = runs[0][0]
    fitted = B.fit_boosters(_boosting_rows(mat, F.col("fold")), [b for _, b in wanted], base.inputs, base.categorical)
    for at, (preset, run_dir) in enumerate(runs):
        mine = [(b, f) for (run, b), f in zip(wanted, fitted) if run == at]
        if not mine:
            continue
        path = os.path.join(run_dir, f"tree_nodes-{uuid.uuid4().hex[:12]}")
        nodes = pd.concat([f.nodes.assign(model_id=b.seed * 100 + b.held_out) for b, f in mine])
        spark.createDataFrame(nodes[_NODE_COLUMNS], B.NODE_SCHEMA).withColumn("model", F.col("model_id")) \
            .repartition("model").write.partitionBy("model").parquet(path)
        rows = [(b.seed * 100 + b.held_out, preset.name, b.seed, b.held_out, list(preset.inputs), float(preset.cutoff),
                 float(preset.boosting.learning_rate), int(preset.boosting.max_depth), f.best_iteration, f.rounds_run,
                 f.base_value, f"{path}/model={b.seed * 100 + b.held_out}") for b, f in mine]
        # Appended: a resumed run adds its rows and never removes earlier ones.
        spark.createDataFrame(rows, CATALOGUE_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(run_dir, "model_manifest"))
        found[at] = sorted(found[at] + rows, key=lambda r: (preset.seeds.index(r[2]), r[3]))
    return found


def _score_boosted(spark, recs, folds, preset, run_dir, rows, saved=None, test: bool = True) -> CVResult:
    """Score every record once by all models of a run that may score it."""
    catalogue = spark.createDataFrame(rows, CATALOGUE_SCHEMA)
    given = set() if saved is None else {r["model_id"] for r in saved[0].select("model_id").collect()}
    fitted = [r[-1] for r in rows if r[0] not in given]
    nodes = spark.read.schema(B.NODE_SCHEMA).parquet(*fitted) if fitted else None
    if given:
        old = saved[1].where(F.col("model_id").isin(list(given)))
        nodes = old if nodes is None else nodes.unionByName(old, allowMissingColumns=True)
    wanted = recs if test else recs.where(F.col("dataset") == "train")
    inputs = preset_inputs(wanted, preset).select("dataset", S.ID, F.array(*preset.inputs).alias("features"))
    ids = catalogue.select("model_id", "seed", F.col("fold").alias("model_fold"))
    scored = materialize(TR.score_fold_models(
        inputs.join(folds, S.ID, "left"), {r[0]: r[3] for r in rows}, TR.load_batches(catalogue, nodes))
        .join(F.broadcast(ids), "model_id"))  # one row per model
    columns = [F.col("seed").cast("int"), F.col("model_fold").cast("int").alias("fold"), S.ID, "probability"]
    oof = scored.where(F.col("dataset") == "train").select(*columns)
    tst = scored.where(F.col("dataset") == "test").select(*columns)
    return CVResult(oof, tst, [(r[2], r[3], r[8], r[9], r[11]) for r in rows], folds)


def _fit_rows(train: DataFrame, k: int) -> DataFrame:
    """Training rows of fold ``k``'s model: other folds, excluded records left out."""
    return train.where((F.col("fold") != k) & ~F.col("__excluded"))


def _meta_path(run_dir: str, seed: int, fold: int) -> str:
    return os.path.join(run_dir, "models", f"seed={seed}", f"fold={fold}", "done")


def _attempt(run_dir: str, seed: int, fold: int) -> str:
    """A fresh folder for one attempt at a model; what a stopped attempt left is never in the way."""
    return os.path.join(run_dir, "models", f"seed={seed}", f"fold={fold}", f"attempt-{uuid.uuid4().hex[:12]}")


def _write_meta(spark: SparkSession, run_dir: str, seed: int, fold: int, meta: tuple[int, int, str]) -> None:
    """Publish a model: its folder counts only once this is written."""
    spark.createDataFrame([meta], "best_iteration int, rounds_run int, path string") \
        .coalesce(1).write.mode("append").json(_meta_path(run_dir, seed, fold))


def _read_meta(spark: SparkSession, run_dir: str, seed: int, fold: int) -> tuple[int, int, str] | None:
    """(best_iteration, rounds_run, path) of a saved model, or None if it was never published."""
    try:
        row = spark.read.schema("best_iteration int, rounds_run int, path string").json(
            _meta_path(run_dir, seed, fold)).first()
    except AnalysisException:
        return None
    return None if row is None else tuple(row)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold probability per statements-segment training record and seed."""
    res = cross_validate_preset(spark, data_dir, STATEMENTS)
    return res.oof.select(F.col("seed").cast("int"), S.ID, F.col("fold").cast("int"), "probability")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round and rounds fitted per seed and fold under a patience of round(5/lr)."""
    res = cross_validate_preset(spark, data_dir, STATEMENTS)
    return spark.createDataFrame([(s, k, b, r) for s, k, b, r, _ in res.manifest],
                                 "seed int, fold int, best_iteration int, rounds_run int")


def save_load_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist every fold-seed model with a manifest; reloaded models score identically.

    The run folder also gets the fold sets, under the name that the manifest's folder implies.
    """
    run_dir = work_dir(spark, "run-ensemble")
    res = cross_validate_preset(spark, data_dir, STATEMENTS, run_dir)
    _write_fold_sets(spark, data_dir, STATEMENTS, res.folds, run_dir)
    return spark.createDataFrame([(s, k, p, b) for s, k, b, _, p in res.manifest],
                                 "seed int, fold int, path string, best_iteration int")


def roc_score(scored: DataFrame, groups: list[str]) -> DataFrame:
    """The default metric: exact area under the ROC curve per group."""
    return M.weighted_auc(scored, groups, score="probability", label="label").withColumnRenamed("auc", "score")


def _cv_report(oof: DataFrame, labels: DataFrame, metric=None) -> DataFrame:
    metric = metric or roc_score
    avg = oof.groupBy(S.ID, "fold").agg(F.avg("probability").alias("probability"))
    scored = materialize(avg.join(labels, S.ID).withColumns({"weight": F.lit(1.0), "g": F.lit(1)}))
    folds = metric(scored, ["fold"]).withColumn("g", F.lit(1)).withColumnRenamed("score", "auc")
    return M.cv_summary(folds, ["g"]).join(metric(scored, ["g"]), "g").select(
        F.col("cv_mean").alias("CV_score"), F.round("score", 5).alias("train_score"),
        F.col("cv_std").alias("train_score_std"))


def _write_fold_sets(spark: SparkSession, data_dir: str, preset: Preset, folds: DataFrame, run_dir: str) -> None:
    """Write the held-out inputs that the models of a run scored, one partition per fold."""
    recs = segment_records(spark, data_dir, preset.segment)
    if preset.learner == "boosting":
        held = preset_inputs(recs.where(F.col("dataset") == "train"), preset).select(S.ID, *preset.inputs)
    else:
        held = design_matrix(recs, preset).where(F.col("dataset") == "train").select(
            S.ID, vector_to_array("features").alias("features"))
    held.join(folds.select(S.ID, "fold"), S.ID).write.mode("errorifexists") \
        .partitionBy("fold").parquet(os.path.join(run_dir, "fold_sets"))


def run_preset(spark: SparkSession, data_dir: str, preset: Preset,
               run_dir: str | None = None) -> dict[str, DataFrame]:
    """Run a preset end to end and write its outputs under ``run_dir``."""
    run_dir = run_dir or work_dir(spark, f"run-{preset.name}")
    # The hold-out check is independent of the fold models: run both at once.
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(lambda: materialize(holdout_evaluate(spark, data_dir, preset)))
        res = cross_validate_preset(spark, data_dir, preset, run_dir)
        hold = pending.result()
    labels = C.load_labels(spark, data_dir).select(S.ID, F.col(S.LABEL).alias("label"))
    report = _cv_report(res.oof, labels, preset.metric)
    test_prob = res.test.groupBy(S.ID).agg(F.avg("probability").alias("probability"))
    submission = test_prob.select(F.col(S.ID).alias("id"),
                                  cutoff_decision(F.col("probability"), preset.cutoff).alias("predict"))
    submission = materialize(submission)
    O.write_submission(submission.orderBy("id"), os.path.join(run_dir, "submission"))
    _write_report(spark, hold, report, os.path.join(run_dir, "report"))
    _write_fold_sets(spark, data_dir, preset, res.folds, run_dir)
    if preset.learner != "boosting":
        # Boosted runs already wrote their catalogue (manifest plus tree nodes).
        spark.createDataFrame([(preset.name, s, k, b, r, p) for s, k, b, r, p in res.manifest],
                              "model_run string, seed int, fold int, best_iteration int, "
                              "rounds_run int, path string") \
            .write.mode("append").parquet(os.path.join(run_dir, "model_manifest"))
    C.write_tables(feature_table(spark, data_dir), os.path.join(run_dir, "feature_tables"))
    return {"submission": submission, "report": report, "holdout": hold, "oof": res.oof}


def _write_report(spark: SparkSession, hold: DataFrame, report: DataFrame, path: str) -> None:
    """Write the hold-out metrics and cross-validated scores as one JSON record."""
    # Both inputs are single-row metric tables.
    row = {**hold.first().asDict(), **report.first().asDict()}
    spark.createDataFrame([row]).coalesce(1).write.mode("errorifexists").json(path)


def train_statements_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements preset end to end; one decision per statements-segment test record."""
    return run_preset(spark, data_dir, STATEMENTS)["submission"]


def train_no_statements_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-statements preset end to end; one decision per test record without revenue."""
    return run_preset(spark, data_dir, NO_STATEMENTS)["submission"]


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older baseline: statements inputs and boosting with cutoff 0.06."""
    return run_preset(spark, data_dir, BASELINE)["submission"]


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest preset: inf->0, median fill, robust scaling, one-hot band, random forest."""
    return run_preset(spark, data_dir, FOREST_PRESET)["submission"]


def score_both_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements and no-statements decisions combined, one per test record, by id."""
    run_dir = work_dir(spark, "run-both")
    a = run_preset(spark, data_dir, STATEMENTS, os.path.join(run_dir, "fin"))["submission"]
    b = run_preset(spark, data_dir, NO_STATEMENTS, os.path.join(run_dir, "nofin"))["submission"]
    merged = O.merge_submissions([a, b])
    O.write_submission(merged, os.path.join(run_dir, "submission"))
    return merged


def resume_cross_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Finish the statements run listed in the model catalogue.

    Models in the catalogue (or saved under ``run_dir``) are loaded; only missing ones are trained.
    """
    saved = (O.read_manifest(spark, data_dir).where(F.col("model_run") == STATEMENTS.name),
             O.read_tree_nodes(spark, data_dir))
    res = cross_validate_preset(spark, data_dir, STATEMENTS, run_dir, saved)
    train = res.oof.groupBy(S.ID, "fold").agg(F.avg("probability").alias("probability")).select(
        F.lit("train").alias("dataset"), S.ID, F.col("fold").cast("int"), "probability")
    test = res.test.groupBy(S.ID).agg(F.avg("probability").alias("probability")).select(
        F.lit("test").alias("dataset"), S.ID, F.lit(None).cast("int").alias("fold"), "probability")
    return train.unionByName(test)


def parameter_sweep(spark: SparkSession, data_dir: str,
                    rates: tuple[float, ...] = (0.02, 0.05, 0.1),
                    depths: tuple[int, ...] = (4, 6), base: Preset = STATEMENTS) -> DataFrame:
    """Cross-validated quality of each boosting setting on the same folds.

    Folds and inputs are made once, and all models of all settings grow together.
    """
    labels = C.load_labels(spark, data_dir).select(S.ID, F.col(S.LABEL).alias("label"))
    recs = segment_records(spark, data_dir, base.segment)
    folds = materialize(assign_folds(recs, base))
    mat = L.fit_ready(design_matrix(recs, base).join(folds, S.ID, "left"), C.delivered_rows(spark, data_dir))
    settings = [(rate, depth) for rate in rates for depth in depths]
    runs = [(replace(base, name=f"sweep-{rate}-{depth}", boosting=replace(
        base.boosting, learning_rate=rate, max_depth=depth,
        patience=B.BoostingParams.patience_for(rate))), work_dir(spark, "run-sweep")) for rate, depth in settings]
    rows = []
    for (rate, depth), (preset, run_dir), models in zip(settings, runs, _boosted_models(spark, mat, runs)):
        res = _score_boosted(spark, recs, folds, preset, run_dir, models, test=False)
        r = _cv_report(res.oof, labels, preset.metric).first()
        rows.append((rate, depth, r["CV_score"], r["train_score"], r["train_score_std"]))
    return spark.createDataFrame(rows, "learning_rate double, max_depth int, cv_score double, "
                                       "train_score double, train_score_std double")


def cross_validate_multiclass(spark: SparkSession, data_dir: str,
                              seeds: list[int] = S.TRAIN_SEEDS, n_folds: int = S.N_FOLDS) -> DataFrame:
    """Out-of-fold class probabilities per vector, stratified folds, averaged over seeds."""
    emb = spark.read.parquet(C.table_path(data_dir, "embeddings")).select("vec_id", "embedding",
                                                                          "label")
    emb = emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                    & ~F.exists("embedding", lambda x: x.isNull()))
    classes = sorted(r[0] for r in emb.select("label").distinct().collect())  # class set
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    shortest, dim = emb.select(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest != dim:
        raise ValueError(f"embeddings have different lengths, from {shortest} to {dim}")
    cols = {f"e{i}": F.col("embedding")[i].cast("double") for i in range(dim)}
    mat = VectorAssembler(inputCols=list(cols), outputCol="features").transform(
        emb.withColumns(cols)).withColumn("label_index", F.element_at(index, F.col("label")))
    mat = SP.stratified_kfold(mat.withColumnRenamed("vec_id", S.ID), n_folds, S.FOLD_SEED,
                              label="label")
    mat = materialize(mat.select(S.ID, "fold", "features",
                                 F.col("label_index").alias("label")))
    tasks = [(s, k) for s in seeds for k in range(1, n_folds + 1)]

    def fit(task):
        seed, k = task
        model = L.random_forest(seed, num_trees=50, max_depth=8).fit(mat.where(F.col("fold") != k))
        return model.transform(mat.where(F.col("fold") == k)).select(
            S.ID, "fold", vector_to_list("probability", len(classes)).alias("p"))

    parts = L.run_parallel(tasks, fit)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    k = len(classes)
    avg = allp.groupBy(S.ID, "fold").agg(*[F.avg(F.col("p")[i]).alias(f"c{i}") for i in range(k)])
    return avg.select(F.col(S.ID).alias("vec_id"), F.col("fold").cast("int"),
                      F.array(*[F.col(f"c{i}") for i in range(k)]).alias("pred_cl"))


def vector_to_list(col: str, size: int) -> F.Column:
    """A probability vector as an array of exactly ``size`` doubles."""
    arr = vector_to_array(F.col(col))
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.coalesce(F.element_at(arr, i + 1), F.lit(0.0)))


def explain_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """Exact TreeSHAP attributions of a boosted run's models on the records each held out.

    Reads only the run folder: the model catalogue, the exported tree nodes and
    the fold sets (the inputs the models scored).  One row per model, record
    and input, with the expected margin as ``base_value``.
    """
    catalogue = spark.read.parquet(os.path.join(run_dir, "model_manifest"))
    # A resumed run appends catalogue rows; one row of each model will do.
    catalogue = catalogue.dropDuplicates(["model_id"])
    listed = catalogue.select("path", "feature_names").collect()  # one row per model
    nodes = spark.read.schema(B.NODE_SCHEMA).parquet(*[r["path"] for r in listed])
    sets = spark.read.parquet(os.path.join(run_dir, "fold_sets"))
    pairs = sets.join(F.broadcast(catalogue.select("model_id", "fold")), "fold")
    rows = pairs.select("model_id", S.ID, F.array(*listed[0]["feature_names"]).alias("features"))
    return TR.explain_batches(rows, TR.load_batches(catalogue, nodes))


def cross_validate_categories(spark: SparkSession, data_dir: str, band: str = "[1-100]",
                              run_dir: str | None = None) -> DataFrame:
    """Scores of boosted trees that take the staff band as a category, by fold and for all (fold NULL).

    ``small_*`` cover companies whose band is exactly ``band``.  Folds are stratified by label.  The
    held-out probabilities are written under ``run_dir``.
    """
    preset = replace(STATEMENTS, name="fin_categories", inputs=[*S.STATEMENT_INPUTS, S.STAFF_RANGE],
                     categorical=[S.STAFF_RANGE], seeds=[42],
                     splitter=lambda train: SP.stratified_kfold(train, S.N_FOLDS, 15, label=S.LABEL))
    run_dir = run_dir or work_dir(spark, "run-categories")
    path = os.path.join(run_dir, "held_out_probabilities")
    res = cross_validate_preset(spark, data_dir, preset, run_dir)
    res.oof.select(S.ID, "fold", "probability").write.parquet(path)
    records = C.load_train(spark, data_dir, where=FX.has_fin()).select(
        S.ID, F.col(S.LABEL).alias("label"), F.coalesce(F.col(S.STAFF_RANGE) == band, F.lit(False)).alias("small"))
    scored = spark.read.parquet(path).join(records, S.ID)
    # Each record counts for its fold and for all records, and a small company once more.
    every = F.array(F.col("fold"), F.lit(None).cast("int"))
    sides = F.when(F.col("small"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    counted = scored.withColumn("fold", F.explode(every)).withColumn("only_small", F.explode(sides))
    auc = M.weighted_auc(counted, ["fold", "only_small"], "probability", weight=None)
    rows, small = F.col("positives") + F.col("negatives"), F.col("only_small")
    return auc.groupBy("fold").agg(
        F.sum(F.when(~small, rows)).alias("rows"), F.max(F.when(~small, F.col("auc"))).alias("auc"),
        F.coalesce(F.sum(F.when(small, rows)), F.lit(0)).alias("small_rows"),
        F.max(F.when(small, F.col("auc"))).alias("small_auc"))
