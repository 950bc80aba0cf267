"""Feature jobs over the delivered company tables.

Each function takes a Spark session and the folder holding the Parquet
tables, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.functions.arith import replace_infinite, round_half_even
from riskloom.operators.duplicates import null_safe_join
from riskloom.operators.stats import distributed_quantiles
from riskloom.session import work_dir
from riskloom.sources import company as C


def select_features(df: DataFrame, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Ordered projection; an unknown name raises instead of yielding NULLs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown feature(s): {', '.join(missing)}")
    return df.select(*keep, *names)


def rename_features(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; keys naming absent columns are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def model_inputs(df: DataFrame, names: list[str], rounded: bool = True,
                 inf_value: float | None = None) -> DataFrame:
    """Replace the named inputs by their model form: ratios computed, optional
    infinity replacement and 6-decimal half-even rounding."""
    cols = {}
    for n in names:
        c = FX.derived_column(n) if n in FX.DERIVED_FORMULAS else F.col(n)
        if inf_value is not None:
            c = replace_infinite(c, inf_value)
        if rounded:
            c = round_half_even(c, 6)
        cols[n] = c.cast("double")
    return df.withColumns(cols)


# ------------------------------------------------------------------ queries
def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct record: any raw field missing, statements present / absent."""
    recs = C.load_records(spark, data_dir)
    return recs.select("dataset", S.ID, FX.has_na().alias("has_na"),
                       FX.has_fin().alias("has_fin"), FX.no_fin().alias("no_fin"))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 financial ratios of every distinct record, IEEE division."""
    recs = C.load_records(spark, data_dir)
    return recs.select("dataset", S.ID, *[c.alias(n) for n, c in FX.ratio_columns().items()])


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared registration age minus squared address age; capital per founder."""
    recs = C.load_records(spark, data_dir)
    return recs.select("dataset", S.ID, *[c.alias(n) for n, c in FX.profile_columns().items()])


def ratios_without_infinity(spark: SparkSession, data_dir: str,
                            constant: float = 0.0) -> DataFrame:
    """Ratios with both infinities replaced by a constant (0 by default)."""
    recs = C.load_records(spark, data_dir)
    return recs.select("dataset", S.ID, *[replace_infinite(c, constant).alias(n)
                                          for n, c in FX.ratio_columns().items()])


def round_model_inputs(spark: SparkSession, data_dir: str,
                       inputs: list[str] = S.STATEMENT_INPUTS) -> DataFrame:
    """Statements-preset inputs rounded to 6 decimals, half to even."""
    recs = C.load_records(spark, data_dir)
    return model_inputs(recs, inputs).select("dataset", S.ID, *inputs)


def statement_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with revenue present (the statements segment), both tables."""
    recs = C.load_records(spark, data_dir, where=FX.has_fin())
    return recs.select("dataset", S.ID)


def has_gap(df: DataFrame) -> F.Column:
    """Whether any raw value, the label or any derived value of a record is missing."""
    derived = [FX.derived_column(n).isNull() for n in S.DERIVED_NAMES]
    raw = [F.col(c).isNull() for c in S.RAW_FEATURES + [S.LABEL]]
    return reduce(lambda a, b: a | b, raw + derived)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records with no missing raw, label or derived value (infinity is a value)."""
    train = C.load_train(spark, data_dir)
    return train.where(~has_gap(train)).select(S.ID, S.LABEL)


def keep_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records with at least one missing raw or derived value."""
    train = C.load_train(spark, data_dir)
    return train.where(has_gap(train)).select(S.ID, S.LABEL)


def encode_staff_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal staff code (exact text) and its -1-filled key form."""
    recs = C.load_records(spark, data_dir)
    return recs.select("dataset", S.ID, FX.staff_code().alias("staff_code"),
                       FX.staff_key().alias("staff_key"))


def select_model_inputs(spark: SparkSession, data_dir: str,
                        inputs: list[str] = S.STATEMENT_INPUTS) -> DataFrame:
    """Statements segment projected onto the preset inputs, label kept apart as target."""
    recs = C.load_records(spark, data_dir, where=FX.has_fin())
    feats = model_inputs(recs, [n for n in inputs if n in FX.DERIVED_FORMULAS], rounded=False)
    feats = feats.withColumn("target", F.col(S.LABEL))
    return select_features(feats, inputs + ["target"], keep=["dataset", S.ID])


def rename_cast_features(spark: SparkSession, data_dir: str,
                         mapping: dict[str, str] | None = None,
                         selected: list[str] | None = None) -> DataFrame:
    """Rename configured columns, select the model matrix and cast it to double."""
    mapping = mapping if mapping is not None else {"ogrn_age": "registration_age",
                                                   "adr_actual_age": "address_age"}
    selected = selected or ["registration_age", "address_age", "has_fin", "has_na"]
    recs = C.load_records(spark, data_dir)
    recs = recs.withColumns({"has_fin": FX.has_fin(), "has_na": FX.has_na()})
    recs = rename_features(recs, mapping)
    out = select_features(recs, selected, keep=["dataset", S.ID])
    return out.select("dataset", S.ID, *[F.col(c).cast("double").alias(c) for c in selected])


def ingest_company_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every delivered row of both tables and publish them typed.

    The tables are written to ``out_dir``, or to a fresh folder, one partition
    per table, and read back; writing them checks every label.
    """
    rows = C.ingest(spark, C.table_path(data_dir, "company_train"),
                    C.table_path(data_dir, "company_test"))
    path = C.write_tables(rows, out_dir or work_dir(spark, "company-tables"))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def stack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of both tables tagged with test_flg, label NULL for test."""
    recs = C.load_records(spark, data_dir)
    return recs.select(F.when(F.col("dataset") == "test", 1).otherwise(0).alias("test_flg"),
                       S.ID, S.LABEL)


def default_rate_summary(train: DataFrame) -> DataFrame:
    """Records, defaults and median leverage (r_25_a) per staff band and segment.

    Counts come from one partially aggregated group-by; the medians from the
    distributed exact quantile operator, joined back on the (few) group keys.
    """
    rows = train.select(F.col(S.STAFF_RANGE).alias("staff_band"), FX.has_fin().alias("has_fin"),
                        F.col(S.LABEL), FX.derived_column("r_25_a").alias("value"))
    keys = ["staff_band", "has_fin"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"),
                                     F.count_if(F.col(S.LABEL) == 1).alias("defaults"))
    medians = distributed_quantiles(rows.where(F.col("value").isNotNull()), keys, [0.5]) \
        .select(*keys, F.col("quantiles")[0].alias("median_r_25_a"))
    return null_safe_join(counts, medians, keys, "left").select(
        *keys, "records", "defaults", "median_r_25_a")


def default_rate_by_staff_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default counts and median leverage by delivered staff band and statement presence."""
    return default_rate_summary(C.load_train(spark, data_dir))


def ratio_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, records whose division gives +inf, -inf, 0/0, a missing operand, or a finite value.

    One projection computes each ratio and its missing-operand flag once; a
    second turns them into a small class code per ratio (so the ratio
    expression is not repeated inside the classification); the (ratio,
    class) pairs are counted with a partially aggregated group-by and the
    150 counts pivoted into 30 rows.
    """
    recs = C.load_records(spark, data_dir)
    classes = ["pos_inf", "neg_inf", "zero_over_zero", "missing_operand", "finite"]
    staged = recs.select(*[FX.derived_column(n).alias(f"v_{n}") for n in S.RATIO_NAMES],
                         *[FX.any_missing(FX.formula_inputs(n)).alias(f"m_{n}")
                           for n in S.RATIO_NAMES])
    pairs = []
    for name in S.RATIO_NAMES:
        value, missing = F.col(f"v_{name}"), F.col(f"m_{name}")
        code = (F.when(missing, F.lit(3))
                .when(value.isNull(), F.lit(2))
                .when(value == float("inf"), F.lit(0))
                .when(value == float("-inf"), F.lit(1))
                .otherwise(F.lit(4)))
        pairs.append(F.struct(F.lit(name).alias("ratio"), code.alias("cls")))
    counts = staged.select(F.inline(F.array(*pairs))).groupBy("ratio", "cls").count()
    return counts.groupBy("ratio").agg(*[
        F.coalesce(F.sum(F.when(F.col("cls") == i, F.col("count"))), F.lit(0)).alias(c)
        for i, c in enumerate(classes)])


__all__ = [
    "missing_flags", "financial_ratios", "profile_features", "ratios_without_infinity",
    "round_model_inputs", "statement_segment_rows", "drop_incomplete_rows",
    "keep_incomplete_rows", "encode_staff_band", "select_model_inputs",
    "rename_cast_features", "ingest_company_files", "stack_train_test",
    "default_rate_by_staff_band", "ratio_anomaly_counts",
]
