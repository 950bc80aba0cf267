"""Duplicate-profile and fold-assignment jobs over the company tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.operators import duplicates as D
from riskloom.operators import splits as SP
from riskloom.operators.duplicates import attach_by_key
from riskloom.operators.ranking import row_index
from riskloom.session import work_dir
from riskloom.sources import company as C


def segment_column(statement_column: str = "ar_revenue") -> F.Column:
    """'fin' for records with financial statements, 'nofin' otherwise."""
    return F.when(F.col(statement_column).isNotNull(), F.lit("fin")).otherwise(F.lit("nofin"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training record per duplicate key, the one with the largest id, with its label."""
    return D.keep_last(C.load_train(spark, data_dir))


def group_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table duplicate-group id (smallest id of the group) and group size."""
    recs = C.load_records(spark, data_dir).select("dataset", S.ID, *S.RAW_FEATURES)
    out = D.with_duplicate_groups(recs, by=["dataset"])
    return out.select("dataset", S.ID, "duplicates_group", "group_rows")


def group_duplicates_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups spanning both tables, with per-table record counts."""
    recs = C.load_records(spark, data_dir).select("dataset", S.ID, *S.RAW_FEATURES)
    extra = {"train_rows": F.count_if(F.col("dataset") == "train"),
             "test_rows": F.count_if(F.col("dataset") == "test")}
    out = D.with_duplicate_groups(recs, extra=extra)
    return out.select("dataset", S.ID, "duplicates_group", "train_rows", "test_rows")


def duplicate_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups, records and defaults per duplicate-group size (training table)."""
    return D.group_size_profile(C.load_train(spark, data_dir))


def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training duplicate groups whose records disagree on the label."""
    return D.label_conflicts(C.load_train(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of both tables with flags, 32 derived features and duplicate groups."""
    recs = C.load_records(spark, data_dir)
    grouped = D.with_duplicate_groups(recs, by=["dataset"])
    return FX.add_features(grouped).select(
        "dataset", S.ID, "has_na", "has_fin", "no_fin", *S.DERIVED_NAMES, "duplicates_group")


def build_feature_tables(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write the train and test feature tables (partitioned by dataset) and read them back."""
    target = out_dir or work_dir(spark, "feature-tables")
    C.write_tables(feature_table(spark, data_dir), target)
    return spark.read.parquet(target).select(
        "dataset", S.ID, "has_na", "has_fin", "no_fin", *S.DERIVED_NAMES, "duplicates_group")


def group_kfold(spark: SparkSession, data_dir: str, n_folds: int = S.N_FOLDS) -> DataFrame:
    """Greedy group folds per segment: largest group first into the lightest fold."""
    recs = C.load_train(spark, data_dir).withColumn("segment", segment_column())
    out = SP.group_kfold(recs.select("segment", S.ID, *S.RAW_FEATURES), n_folds=n_folds,
                         by=["segment"])
    return out.select("segment", S.ID, "fold")


def statement_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training records of the statements segment."""
    return C.load_train(spark, data_dir, where=FX.has_fin())


def stratified_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                       seed: int = S.FOLD_SEED) -> DataFrame:
    """Seeded, label-stratified 20% hold-out of the statements segment."""
    df = statement_train(spark, data_dir).select(S.ID, S.LABEL)
    return SP.stratified_holdout(df, test_size, seed).select(S.ID, S.LABEL, "holdout")


def stratified_kfold(spark: SparkSession, data_dir: str, n_folds: int = S.N_FOLDS,
                     seed: int = S.FOLD_SEED) -> DataFrame:
    """Seeded folds preserving the default rate, statements segment."""
    df = statement_train(spark, data_dir).select(S.ID, S.LABEL)
    return SP.stratified_kfold(df, n_folds, seed).select(S.ID, S.LABEL, "fold")


def shuffled_kfold(spark: SparkSession, data_dir: str, n_folds: int = S.N_FOLDS,
                   seed: int = S.FOLD_SEED) -> DataFrame:
    """Seeded near-equal folds, statements segment."""
    df = statement_train(spark, data_dir).select(S.ID)
    return SP.shuffled_kfold(df, n_folds, seed).select(S.ID, "fold")


def parity_key_columns(sentinel: float = -1.0) -> dict[str, F.Column]:
    """Key of the parity numbering, in key order, with every missing value set to ``sentinel``.

    Raw features (staff band recoded 1/2/3 for its three exact texts; other
    texts kept and ordered after every number), the statements flag, the 32
    derived features and the table flag.  Because the fill happens after the
    derived features are computed, a missing raw value and a real -1 share a
    key unless a derived feature separates them.
    """
    cols: dict[str, F.Column] = {}
    fill = F.lit(float(sentinel))
    code = FX.staff_code()
    for name in S.RAW_FEATURES:
        if name == S.STAFF_RANGE:
            text = F.col(S.STAFF_RANGE)
            cols["__staff_is_text"] = (text.isNotNull() & code.isNull()).cast("int")
            cols["__staff_num"] = F.when(text.isNull(), fill).otherwise(code.cast("double"))
            cols["__staff_text"] = F.when(code.isNull(), text)
        else:
            cols[name] = F.coalesce(F.col(name), fill)
    cols["has_fin"] = FX.has_fin().cast("int")
    for name in S.DERIVED_NAMES:
        cols[name] = F.coalesce(FX.derived_column(name), fill)
    cols["test_flg"] = F.when(F.col("dataset") == "test", 1).otherwise(0)
    return cols


def group_duplicates_dense_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense duplicate-group numbers from 0 in sorted key order, -1 fill and staff codes.

    Distinct keys are ranked with the distributed row index (range
    partitioning, no single-task window), then attached to every record with
    the hot-key-aware join.
    """
    recs = C.load_records(spark, data_dir)
    key = parity_key_columns()
    keyed = recs.select("dataset", S.ID, *[v.alias(k) for k, v in key.items()])
    key_cols = list(key)
    distinct = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("group_rows"))
    order = []
    for c in key_cols:
        order.append(F.col(c).asc_nulls_first())
    numbered = row_index(distinct, [], order, name="duplicates_group")
    out = attach_by_key(keyed, numbered, key_cols)
    return out.select("dataset", S.ID, "test_flg", "duplicates_group", "group_rows")
