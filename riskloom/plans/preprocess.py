"""Fitted preprocessing jobs for the forest preset's inputs.

Fit rows are the distinct training records with statements (revenue
present); statistics are applied to the same segment of both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import features as FX
from riskloom.functions.arith import replace_infinite
from riskloom.operators import preprocess as PP
from riskloom.session import materialize
from riskloom.sources import company as C


def forest_frame(records: DataFrame, columns: list[str] = S.FOREST_CONTINUOUS,
                 inf_value: float = 0.0) -> DataFrame:
    """Keys, staff band, label and the continuous forest inputs with infinities replaced."""
    cols = {}
    for c in columns:
        e = FX.derived_column(c) if c in FX.DERIVED_FORMULAS else F.col(c)
        cols[c] = replace_infinite(e, inf_value).cast("double")
    keep = [c for c in ("dataset", S.ID, S.STAFF_RANGE, S.LABEL) if c in records.columns]
    return records.select(*keep, *[v.alias(k) for k, v in cols.items()])


def _fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to fit on, staged since every statistic reads them again."""
    return materialize(forest_frame(C.load_train(spark, data_dir, where=FX.has_fin())))


def _apply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_frame(C.load_records(spark, data_dir, where=FX.has_fin()))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median (and present count) of each continuous forest input."""
    model = PP.Imputer(S.FOREST_CONTINUOUS, "median").fit(_fit_rows(spark, data_dir))
    return model.statistics(spark).withColumnRenamed("fill", "median")


def impute_alternatives(spark: SparkSession, data_dir: str, constant: float = 0.0) -> DataFrame:
    """Mean, most frequent value (smallest on ties) and the constant fill per input."""
    fit = _fit_rows(spark, data_dir)
    mean = PP.Imputer(S.FOREST_CONTINUOUS, "mean").fit(fit)
    mode = PP.Imputer(S.FOREST_CONTINUOUS, "most_frequent").fit(fit)
    rows = [(c, mean.fill[c], mode.fill[c], float(constant)) for c in S.FOREST_CONTINUOUS]
    return spark.createDataFrame(
        rows, "column_name string, mean double, most_frequent double, constant double")


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 missing flags for inputs that had gaps at fit time, per record of both tables."""
    model = PP.MissingIndicator(S.FOREST_CONTINUOUS).fit(_fit_rows(spark, data_dir))
    rows = _apply_rows(spark, data_dir)
    return PP.long_form(rows, ["dataset", S.ID], model.expressions(), name="flag_name",
                        value="flag")


def _imputed_scaler(spark: SparkSession, data_dir: str):
    fit = _fit_rows(spark, data_dir)
    imputer = PP.Imputer(S.FOREST_CONTINUOUS, "median").fit(fit)
    scaler = PP.RobustScaler(S.FOREST_CONTINUOUS).fit(imputer.transform(fit))
    return imputer, scaler


def robust_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and divisor of each input after median imputation."""
    _, scaler = _imputed_scaler(spark, data_dir)
    return scaler.statistics(spark)


def impute_and_scale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill then robust scaling, one row per record and input."""
    imputer, scaler = _imputed_scaler(spark, data_dir)
    rows = imputer.transform(_apply_rows(spark, data_dir))
    return PP.long_form(rows, ["dataset", S.ID], scaler.expressions())


def quantile_normalize(spark: SparkSession, data_dir: str,
                       columns: tuple[str, ...] = ("ar_revenue", "ul_capital_sum")) -> DataFrame:
    """Skewed amounts mapped through the training empirical CDF to normal scores."""
    cols = list(columns)
    fit = C.load_train(spark, data_dir).select(*cols)
    model = PP.QuantileNormalizer(cols).fit(fit)
    rows = model.transform(C.load_records(spark, data_dir).select("dataset", S.ID, *cols))
    return PP.long_form(rows, ["dataset", S.ID], {c: F.col(c) for c in cols})


def one_hot_staff_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per staff band seen in training; unseen values give all zeros."""
    model = PP.OneHotEncoder([S.STAFF_RANGE]).fit(_fit_rows(spark, data_dir))
    rows = _apply_rows(spark, data_dir)
    cats = model.categories[S.STAFF_RANGE]
    structs = [F.struct(F.lit(v).cast("string").alias("category"),
                        F.col(S.STAFF_RANGE).eqNullSafe(F.lit(v)).cast("double").alias("indicator"))
               for v in cats]
    return rows.select("dataset", S.ID, F.inline(F.array(*structs)))


def approx_column_quantiles(spark: SparkSession, data_dir: str,
                            relative_error: float = 1e-4) -> DataFrame:
    """Quartiles with bounded rank error (constant memory per column) and exact counts."""
    out = PP.approx_quartiles(_fit_rows(spark, data_dir), S.FOREST_CONTINUOUS, relative_error)
    return out.select("column_name", "present", "q25", "median", "q75")


def preprocess_matrix(fit: DataFrame, rows: DataFrame, categorical: list[str],
                      continuous: list[str], skewed: list[str] = (),
                      passthrough: list[str] = (), keys: list[str] = ("dataset", S.ID),
                      categories: dict[str, list] | None = None):
    """Route columns by role and return the ordered, named model matrix.

    categorical -> one-hot; continuous -> median fill, robust scaling;
    skewed -> median fill, quantile normalisation, robust scaling;
    passthrough unchanged.  Output order: one-hot, continuous, skewed,
    passthrough; unlisted columns are dropped.
    """
    out_cols: list[str] = []
    steps = []
    if categorical:
        onehot = PP.OneHotEncoder(list(categorical), categories).fit(fit)
        steps.append(onehot)
        out_cols += [n for c in categorical for n in onehot.names[c]]
    num = list(continuous) + list(skewed)
    if num:
        imputer = PP.Imputer(num, "median").fit(fit)
        fit_i = imputer.transform(fit)
        steps.append(imputer)
        if skewed:
            qn = PP.QuantileNormalizer(list(skewed)).fit(fit_i)
            fit_i = qn.transform(fit_i)
            steps.append(qn)
        steps.append(PP.RobustScaler(num).fit(fit_i))
        out_cols += num
    out_cols += list(passthrough)
    collisions = sorted({c for c in out_cols if out_cols.count(c) > 1})
    if collisions:
        raise ValueError(f"preprocessed column names collide: {', '.join(collisions)}")
    applied = rows
    for step in steps:
        applied = step.transform(applied)
    return applied.select(*keys, *[F.col(f"`{c}`").cast("double").alias(c) for c in out_cols])


def preprocess_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest preset's matrix: one-hot staff band, then 59 imputed, scaled inputs."""
    return preprocess_matrix(_fit_rows(spark, data_dir), _apply_rows(spark, data_dir),
                             [S.STAFF_RANGE], S.FOREST_CONTINUOUS,
                             categories={S.STAFF_RANGE: list(S.STAFF_CODES)})
