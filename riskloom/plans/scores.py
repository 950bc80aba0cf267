"""Jobs over stored model outputs: held-out scores, test scores, submissions.

Held-out scores carry one probability per training seed; test scores carry
one probability per fold-seed model.  Labels come from the distinct training
records; the model catalogue supplies each run's cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions.arith import cutoff_decision, safe_ratio
from riskloom.operators import metrics as M
from riskloom.operators.calibration import monotone_rates
from riskloom.operators.duplicates import null_safe_join
from riskloom.session import work_dir
from riskloom.sources import company as C
from riskloom.sources import outputs as O


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the seed-averaged score, weight and the record's label."""
    oof = O.read_oof_scores(spark, data_dir)
    labels = C.load_labels(spark, data_dir)
    return (oof.join(labels, S.ID, "inner")
            .select("model_run", S.ID, "fold", "seed_probs", "weight",
                    M.array_mean(F.col("seed_probs")).alias("probability"),
                    F.col(S.LABEL).alias("label")))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions joined to their training records by id, with the label."""
    return _scored(spark, data_dir).select(
        "model_run", S.ID, "fold", "probability", F.col("label").alias(S.LABEL))


def average_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One out-of-fold score per run and record: the mean over training seeds."""
    oof = O.read_oof_scores(spark, data_dir)
    return oof.select("model_run", S.ID, "fold",
                      M.array_mean(F.col("seed_probs")).alias("probability"))


def stack_fold_outputs(spark: SparkSession, data_dir: str,
                       seeds: list[int] = S.RUN_SEEDS) -> DataFrame:
    """One row per record and seed from the per-seed probability arrays."""
    oof = O.read_oof_scores(spark, data_dir)
    seed_arr = F.array(*[F.lit(s) for s in seeds])
    return (oof.select("model_run", S.ID, "fold", F.posexplode("seed_probs").alias("pos", "p"))
            .select("model_run", S.ID, F.element_at(seed_arr, F.col("pos") + 1).alias("seed"),
                    "fold", F.col("p").alias("probability")))


def resolve_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation weight (1 when missing) and fitting weight (the same, none given)."""
    oof = O.read_oof_scores(spark, data_dir)
    ew = F.coalesce(F.col("weight"), F.lit(1.0))
    return oof.select("model_run", S.ID, ew.alias("eval_weight"), ew.alias("fit_weight"))


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean and spread of the fold-seed probabilities per test record."""
    latest = O.latest_test_scores(spark, data_dir)
    return latest.select("model_run", S.ID, M.array_mean(F.col("model_probs")).alias("probability"),
                         M.array_spread(F.col("model_probs")).alias("spread"))


def make_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble test probability per record turned into a decision at the run's cutoff."""
    latest = O.latest_test_scores(spark, data_dir)
    cut = O.run_cutoffs(spark, data_dir)
    p = M.array_mean(F.col("model_probs"))
    return (latest.join(F.broadcast(cut), "model_run", "inner")
            .select("model_run", F.col(S.ID).alias("id"),
                    cutoff_decision(p, F.col("cutoff")).alias("predict")))


def apply_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-averaged held-out probability and its decision at the run's cutoff."""
    oof = average_seeds(spark, data_dir)
    cut = O.run_cutoffs(spark, data_dir)
    return (oof.join(F.broadcast(cut), "model_run", "inner")
            .select("model_run", S.ID, "probability",
                    cutoff_decision(F.col("probability"), F.col("cutoff")).alias("decision")))


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    cut = O.run_cutoffs(spark, data_dir)
    return (_scored(spark, data_dir).join(F.broadcast(cut), "model_run", "inner")
            .withColumn("decision", cutoff_decision(F.col("probability"), F.col("cutoff"))))


def decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy, decision AUC, precision, recall, F1 per run."""
    out = M.decision_metrics(_decided(spark, data_dir), ["model_run"])
    return out.select("model_run", "tp", "fp", "fn", "tn", "accuracy", "balanced_accuracy",
                      "decision_auc", "precision", "recall", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per run."""
    return M.classification_report(_decided(spark, data_dir), ["model_run"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact weighted AUC of the seed-averaged held-out score per run."""
    scored = _scored(spark, data_dir)
    return M.weighted_auc(scored, ["model_run"], score="probability", label="label",
                          weight="weight")


def binned_auc(spark: SparkSession, data_dir: str, bins: int = 1 << 16) -> DataFrame:
    """Histogram approximation of the weighted AUC per run, one pass."""
    scored = _scored(spark, data_dir)
    return M.binned_auc(scored, ["model_run"], score="probability", label="label",
                        weight="weight", bins=bins)


def _per_seed(spark: SparkSession, data_dir: str, seeds: list[int] = S.RUN_SEEDS) -> DataFrame:
    scored = _scored(spark, data_dir)
    seed_arr = F.array(*[F.lit(s) for s in seeds])
    return scored.select("model_run", S.ID, "fold", "weight", "label",
                         F.posexplode("seed_probs").alias("pos", "score")).select(
        "model_run", F.element_at(seed_arr, F.col("pos") + 1).alias("seed"), "fold",
        S.ID, "weight", "label", "score")


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted AUC per run, seed and fold (5 decimals), with row and positive counts."""
    auc = M.weighted_auc(_per_seed(spark, data_dir), ["model_run", "seed", "fold"],
                         score="score", label="label", weight="weight")
    return auc.select("model_run", "seed", "fold", F.round("auc", 5).alias("auc"),
                      (F.col("positives") + F.col("negatives")).alias("rows"), "positives")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and seed: mean and population deviation of fold AUCs, and pooled AUC."""
    per_seed = _per_seed(spark, data_dir)
    folds = M.weighted_auc(per_seed, ["model_run", "seed", "fold"], score="score", label="label")
    summary = M.cv_summary(folds, ["model_run", "seed"])
    pooled = M.weighted_auc(per_seed, ["model_run", "seed"], score="score", label="label")
    return summary.join(pooled.select("model_run", "seed", F.round("auc", 5).alias("pooled_auc")),
                        ["model_run", "seed"]).select("model_run", "seed", "cv_mean", "cv_std",
                                                      "pooled_auc")


def ensemble_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline scores on seed-averaged probabilities: CV_score, train_score, train_score_std."""
    scored = _scored(spark, data_dir)
    folds = M.weighted_auc(scored, ["model_run", "fold"], score="probability", label="label")
    summary = M.cv_summary(folds, ["model_run"])
    pooled = M.weighted_auc(scored, ["model_run"], score="probability", label="label")
    return summary.join(pooled, "model_run").select(
        "model_run", F.col("cv_mean").alias("CV_score"),
        F.round("auc", 5).alias("train_score"), F.col("cv_std").alias("train_score_std"))


def slice_scores(spark: SparkSession, data_dir: str, band: str = "[1-100]") -> DataFrame:
    """AUC of a masked subset (one exact staff band) per fold and pooled (fold NULL)."""
    train = (C.read_company(spark, C.table_path(data_dir, "company_train"), True)
             .select(S.ID, S.STAFF_RANGE).dropDuplicates([S.ID]))
    masked = (_scored(spark, data_dir).join(train, S.ID, "inner")
              .where(F.col(S.STAFF_RANGE) == F.lit(band)))
    per_fold = M.weighted_auc(masked, ["model_run", "fold"], score="probability", label="label")
    pooled = M.weighted_auc(masked, ["model_run"], score="probability", label="label")
    pooled = pooled.withColumn("fold", F.lit(None).cast("int"))
    cols = ["model_run", "fold", F.round("auc", 5).alias("auc"),
            (F.col("positives") + F.col("negatives")).alias("rows")]
    return per_fold.select(*cols).unionByName(pooled.select(*cols))


def cutoff_sweep(spark: SparkSession, data_dir: str, steps: int = 30) -> DataFrame:
    """Decision counts and precision/recall/F1 at cutoffs k/100, k = 1..steps.

    Each record is reduced to how many cutoffs it exceeds; the per-cutoff
    counts then come from a tiny histogram, without pairing rows and cutoffs.
    """
    scored = _scored(spark, data_dir)
    p = F.col("probability")
    exceeded = sum(((p > F.lit(k / 100)).cast("int") for k in range(1, steps + 1)), F.lit(0))
    hist = (scored.select("model_run", "label", exceeded.alias("m"))
            .groupBy("model_run", "label", "m").count())
    expanded = hist.select("model_run", "label", "m", "count",
                           F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("k"))
    y, dec = F.col("label"), F.col("m") >= F.col("k")
    counts = expanded.groupBy("model_run", "k").agg(
        F.sum(F.when((y == 1) & dec, F.col("count")).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & dec, F.col("count")).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & ~dec, F.col("count")).otherwise(0)).alias("fn"),
        F.sum(F.when((y == 0) & ~dec, F.col("count")).otherwise(0)).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "model_run", (F.col("k") / 100).alias("cutoff"),
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def calibration_table(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Predicted vs observed default rate in ten probability bands per run."""
    scored = _scored(spark, data_dir)
    band = F.least(F.floor(F.col("probability") * bands) + 1, F.lit(bands)).cast("int")
    return (scored.withColumn("band", band).groupBy("model_run", "band")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("label") == 1).alias("defaults"),
                 F.avg("probability").alias("mean_probability"))
            .withColumn("default_rate", F.col("defaults") / F.col("records")))


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records, defaults, default rate and weight per run and fold."""
    scored = _scored(spark, data_dir)
    return (scored.groupBy("model_run", "fold")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("label") == 1).alias("defaults"),
                 F.sum(F.coalesce(F.col("weight"), F.lit(1.0))).alias("weight_sum"))
            .withColumn("default_rate", F.col("defaults") / F.col("records"))
            .select("model_run", "fold", "records", "defaults", "default_rate", "weight_sum"))


def fold_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, held-out and training-excluded records per run and fold.

    Exclusion rule: a missing staff band.  Excluded records leave training
    only; they are still held out in their own fold.
    """
    oof = O.read_oof_scores(spark, data_dir).select("model_run", S.ID, "fold")
    train = (C.read_company(spark, C.table_path(data_dir, "company_train"), True)
             .select(S.ID, S.STAFF_RANGE).dropDuplicates([S.ID]))
    marked = oof.join(train.withColumn("__present", F.lit(True)), S.ID, "left").withColumn(
        "excluded", F.coalesce(F.col("__present"), F.lit(False)) & F.col(S.STAFF_RANGE).isNull())
    per_fold = marked.groupBy("model_run", "fold").agg(
        F.count(F.lit(1)).alias("fold_n"), F.count_if("excluded").alias("fold_ex"))
    totals = per_fold.groupBy("model_run").agg(F.sum("fold_n").alias("run_n"),
                                               F.sum("fold_ex").alias("run_ex"))
    # One row per run: a tiny broadcast.
    j = per_fold.join(F.broadcast(totals), "model_run")
    others_ex = F.col("run_ex") - F.col("fold_ex")
    return j.select("model_run", "fold",
                    ((F.col("run_n") - F.col("fold_n")) - others_ex).alias("train_rows"),
                    F.col("fold_n").alias("held_out_rows"),
                    others_ex.alias("excluded_rows"))


def fold_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of a run held out in two or more folds."""
    train = C.load_train(spark, data_dir).select(S.ID, *S.RAW_FEATURES)
    oof = O.read_oof_scores(spark, data_dir).select("model_run", S.ID, "fold")
    per_run = (oof.join(train, S.ID, "inner")
               .groupBy("model_run", *S.RAW_FEATURES)
               .agg(F.countDistinct("fold").alias("folds"), F.count(F.lit(1)).alias("records"))
               .where(F.col("folds") >= 2))
    group_ids = train.groupBy(*S.RAW_FEATURES).agg(F.min(S.ID).alias("duplicates_group"))
    # Both sides hold one row per key, so the key join carries no hot key.
    return null_safe_join(per_run, group_ids, S.RAW_FEATURES, "inner").select(
        "model_run", "duplicates_group", "folds", "records")


def merge_submission_files(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """All delivered decision lines (UNION ALL), ascending by id; also written as ';' CSV."""
    lines = O.read_submission_lines(spark, data_dir)
    merged = O.merge_submissions([lines])
    O.write_submission(merged, out_dir or work_dir(spark, "merged-submission"))
    return merged


def audit_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered decision: is it for a known company, given once, and as scored.

    One row per company to be scored or named by a file.  The three sources are stacked and
    grouped by id, so no side is joined or broadcast.
    """
    def rows(df: DataFrame, known=False, file=None, delivered=None, expected=None) -> DataFrame:
        none = F.lit(None)
        return df.select("id", F.lit(known).alias("known"),
                         (none if file is None else F.col(file)).cast("string").alias("file"),
                         (none if delivered is None else F.col(delivered)).cast("int").alias("delivered"),
                         (none if expected is None else F.col(expected)).cast("int").alias("expected"))

    companies = spark.read.parquet(C.table_path(data_dir, "company_test")).select(F.col(S.ID).alias("id"))
    stacked = rows(companies, known=True) \
        .unionByName(rows(O.read_submission_lines(spark, data_dir), file="file_name", delivered="predict")) \
        .unionByName(rows(make_submission(spark, data_dir), expected="predict"))

    def agreed(name: str) -> F.Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    checked = stacked.groupBy("id").agg(F.bool_or("known").alias("known"), F.count_distinct("file").alias("files"),
                                        agreed("delivered"), agreed("expected"))
    ok = F.col("known") & (F.col("files") == 1) & (F.col("delivered") == F.col("expected"))
    return checked.where(F.col("known") | (F.col("files") > 0)).withColumn("ok", F.coalesce(ok, F.lit(False)))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each run's latest test scores into the default rates seen at such held-out scores.

    The curve of a run is its weighted isotonic regression; a run without held-out scores has no rates.
    """
    weight = F.coalesce(F.nanvl("weight", F.lit(None)), F.lit(1.0))
    points = _scored(spark, data_dir).select("model_run", F.round("probability", 9).alias("score"), "label",
                                             weight.alias("weight"))
    scores = O.latest_test_scores(spark, data_dir).select(
        "model_run", S.ID, F.round(M.array_mean(F.col("model_probs")), 9).alias("score"))
    return monotone_rates(points, scores, "model_run").select("model_run", S.ID, "score",
                                                              F.col("rate").alias("default_rate"))
