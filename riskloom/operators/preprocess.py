"""Fitted preprocessing: statistics learned on training rows, applied to any table.

``fit`` runs one Spark aggregate over the fit rows and keeps the resulting
small statistics (a few numbers per column) on the Spark driver; ``transform``
turns them into literal-bearing native expressions, so applying a model is a
projection with no shuffle.  Test rows never reach ``fit``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.normal import inverse_normal_cdf_staged
from riskloom.operators.stats import approx_quantile, most_frequent_values, wide_quantiles

BOUND = 1e-7  # probability clip of the quantile transform

#: One-hot encoding a column with more distinct values is refused: it gets a column for each.
MAX_CATEGORIES = 1000


def _require_present(counts: dict[str, int], what: str) -> None:
    empty = [c for c, n in counts.items() if not n]
    if empty:
        raise ValueError(f"{what}: no present value to fit in column(s) {', '.join(empty)}")


def _check_finite(df: DataFrame, columns: list[str], what: str) -> None:
    row = df.agg(*[F.count_if(F.col(c).isin(float("inf"), float("-inf"))).alias(c)
                   for c in columns]).first()
    bad = [c for c in columns if row[c]]
    if bad:
        raise ValueError(f"{what}: infinite values in column(s) {', '.join(bad)}")


# ------------------------------------------------------------------ imputer
@dataclass
class ImputerModel:
    fill: dict[str, float]
    present: dict[str, int]
    strategy: str

    def expressions(self) -> dict[str, Column]:
        return {c: F.coalesce(F.col(c), F.lit(float(v))) for c, v in self.fill.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())

    def statistics(self, spark: SparkSession) -> DataFrame:
        rows = [(c, int(self.present[c]), float(self.fill[c])) for c in self.fill]
        return spark.createDataFrame(rows, "column_name string, present long, fill double")


@dataclass
class Imputer:
    """Fill missing values with a train statistic: median, mean, most_frequent or constant."""

    columns: list[str]
    strategy: str = "median"
    constant: float = 0.0

    def fit(self, df: DataFrame) -> ImputerModel:
        aggs = [F.count(c).alias(f"n__{i}") for i, c in enumerate(self.columns)]
        if self.strategy == "median":
            medians = wide_quantiles(df, self.columns, [0.5])
        elif self.strategy == "mean":
            aggs += [F.avg(c).alias(f"v__{i}") for i, c in enumerate(self.columns)]
        elif self.strategy == "most_frequent":
            modes = {r["column_name"]: r["most_frequent"]
                     for r in most_frequent_values(df, self.columns).collect()}
        elif self.strategy == "constant":
            pass
        else:
            raise ValueError(f"unknown imputation strategy {self.strategy!r}")
        row = df.agg(*aggs).first()
        present = {c: int(row[f"n__{i}"]) for i, c in enumerate(self.columns)}
        if self.strategy == "median":
            _require_present(present, "median imputation")
            fill = {c: float(medians[c][0]) for c in self.columns}
        elif self.strategy == "most_frequent":
            _require_present(present, "most_frequent imputation")
            fill = {c: float(modes[c]) for c in self.columns}
        elif self.strategy != "constant":
            _require_present(present, f"{self.strategy} imputation")
            fill = {c: float(row[f"v__{i}"]) for i, c in enumerate(self.columns)}
        else:
            fill = {c: float(self.constant) for c in self.columns}
        return ImputerModel(fill, present, self.strategy)


# -------------------------------------------------------- missing indicators
@dataclass
class MissingIndicatorModel:
    flagged: list[str]
    suffix: str = "_missing_flag"

    def expressions(self) -> dict[str, Column]:
        return {c + self.suffix: F.col(c).isNull().cast("double") for c in self.flagged}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


@dataclass
class MissingIndicator:
    """A 0/1 flag for each column that had a gap at fit time."""

    columns: list[str]
    suffix: str = "_missing_flag"

    def fit(self, df: DataFrame) -> MissingIndicatorModel:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"m__{i}")
                       for i, c in enumerate(self.columns)]).first()
        return MissingIndicatorModel([c for i, c in enumerate(self.columns) if row[f"m__{i}"]],
                                     self.suffix)


# ------------------------------------------------------------ robust scaler
@dataclass
class RobustScalerModel:
    center: dict[str, float]
    q25: dict[str, float]
    q75: dict[str, float]

    def scale(self, c: str) -> float:
        width = self.q75[c] - self.q25[c]
        return width if width != 0 else 1.0

    def expressions(self) -> dict[str, Column]:
        return {c: (F.col(c) - F.lit(self.center[c])) / F.lit(self.scale(c)) for c in self.center}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())

    def statistics(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.center[c], self.q25[c], self.q75[c], self.scale(c)) for c in self.center]
        return spark.createDataFrame(
            rows, "column_name string, median double, q25 double, q75 double, scale double")


@dataclass
class RobustScaler:
    """``(x - median) / (q75 - q25)`` with interpolated quartiles; a zero range divides by 1."""

    columns: list[str]

    def fit(self, df: DataFrame) -> RobustScalerModel:
        _check_finite(df, self.columns, "robust scaling")
        q = wide_quantiles(df, self.columns, [0.25, 0.5, 0.75])
        empty = [c for c, v in q.items() if v is None]
        if empty:
            raise ValueError(f"robust scaling: no present value in column(s) {', '.join(empty)}")
        return RobustScalerModel({c: float(v[1]) for c, v in q.items()},
                                 {c: float(v[0]) for c, v in q.items()},
                                 {c: float(v[2]) for c, v in q.items()})


@dataclass
class StandardScalerModel:
    mean: dict[str, float]
    deviation: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(self.deviation[c] or 1.0) for c, m in self.mean.items()})


@dataclass
class StandardScaler:
    """``(x - mean) / deviation`` with the population deviation; a deviation of 0 divides by 1."""

    columns: list[str]

    def fit(self, df: DataFrame) -> StandardScalerModel:
        _check_finite(df, self.columns, "standard scaling")
        row = df.agg(*[f(c).alias(f"{name}__{i}") for i, c in enumerate(self.columns)
                       for name, f in (("n", F.count), ("m", F.avg), ("s", F.stddev_pop))]).first()
        _require_present({c: row[f"n__{i}"] for i, c in enumerate(self.columns)}, "standard scaling")
        return StandardScalerModel(*({c: float(row[f"{name}__{i}"]) for i, c in enumerate(self.columns)} for name in "ms"))


# -------------------------------------------------------- quantile transform
def _interp_expression(x: Column, knots: list[float]) -> Column:
    """Map ``x`` to [0, 1] through the empirical CDF given by ``knots``.

    Knot i sits at reference i/(m-1).  A value equal to repeated knots maps to
    the mean of the lowest and highest matching references; values between
    knots interpolate linearly; at or beyond the end knots they map to 0 or 1.
    """
    last = max(len(knots) - 1, 1)
    values = F.array(*[F.lit(v) for v in knots])
    below, upto = (F.size(F.filter(values, test)) for test in (lambda k: k < x, lambda k: k <= x))
    v0, v1 = F.get(values, below - 1), F.get(values, below)
    r0, r1 = (below - 1) / F.lit(last), below / F.lit(last)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x >= F.lit(knots[-1]), F.lit(1.0)).when(x <= F.lit(knots[0]), F.lit(0.0))
            .when(upto > below, 0.5 * (r1 + (upto - 1) / F.lit(last)))
            .otherwise(r0 + (x - v0) * ((r1 - r0) / (v1 - v0))))


@dataclass
class QuantileNormalizerModel:
    knots: dict[str, list[float]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column by its normal score (staged projections)."""
        probs = {f"__u_{c}": F.least(F.greatest(_interp_expression(F.col(c), k), F.lit(BOUND)),
                                     F.lit(1 - BOUND))
                 for c, k in self.knots.items()}
        out = df.withColumns(probs)
        for c in self.knots:
            out = inverse_normal_cdf_staged(out, f"__u_{c}", c).drop(f"__u_{c}")
        return out


@dataclass
class QuantileNormalizer:
    """Empirical CDF over ``min(n_quantiles, n)`` evenly spaced percentiles, then the normal quantile."""

    columns: list[str]
    n_quantiles: int = 100

    def fit(self, df: DataFrame) -> QuantileNormalizerModel:
        _check_finite(df, self.columns, "quantile normalisation")
        counts = df.agg(*[F.count(c).alias(f"n__{i}") for i, c in enumerate(self.columns)]).first()
        present = {c: int(counts[f"n__{i}"]) for i, c in enumerate(self.columns)}
        _require_present(present, "quantile normalisation")
        by_m: dict[int, list[str]] = {}
        for c in self.columns:
            by_m.setdefault(min(self.n_quantiles, present[c]), []).append(c)
        knots: dict[str, list[float]] = {}
        for m, cols in by_m.items():
            probs = [j / (m - 1) if m > 1 else 0.5 for j in range(m)]
            for c, vals in wide_quantiles(df, cols, probs).items():
                knots[c] = [float(v) for v in vals]
        return QuantileNormalizerModel({c: knots[c] for c in self.columns})


# ---------------------------------------------------------------- one-hot
_STRIP = re.compile(r"[ ()\[\]><]")


def one_hot_name(column: str, category: str | None) -> str:
    """``<column>_<category>`` with spaces and ( ) [ ] > < removed; missing is ``nan``."""
    text = "nan" if category is None else category
    return f"{column}_{_STRIP.sub('', text)}"


@dataclass
class OneHotModel:
    categories: dict[str, list]

    @property
    def names(self) -> dict[str, list[str]]:
        """Output column names per input column; raises if two names collide."""
        names = {c: [one_hot_name(c, v) for v in cats] for c, cats in self.categories.items()}
        flat = [n for ns in names.values() for n in ns]
        dup = sorted({n for n in flat if flat.count(n) > 1})
        if dup:
            raise ValueError(f"one-hot output names collide: {', '.join(dup)}")
        return names

    def expressions(self) -> dict[str, Column]:
        out = {}
        names = self.names
        for c, cats in self.categories.items():
            for v, name in zip(cats, names[c]):
                out[name] = F.col(c).eqNullSafe(F.lit(v)).cast("double")
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


@dataclass
class OneHotEncoder:
    """One 0/1 column per sorted category (missing is a category if seen); unseen -> zeros.

    Categories are learned from the fit rows unless given explicitly.
    """

    columns: list[str]
    categories: dict[str, list] | None = None

    def fit(self, df: DataFrame) -> OneHotModel:
        cats = {}
        for c in self.columns:
            if self.categories and c in self.categories:
                values = list(self.categories[c])
            else:
                values = [r[0] for r in df.select(c).distinct().limit(MAX_CATEGORIES + 1).collect()]
                if len(values) > MAX_CATEGORIES:
                    raise ValueError(f"column {c!r} has more than {MAX_CATEGORIES} categories to encode")
            cats[c] = sorted(values, key=lambda v: (v is None, v))
        return OneHotModel(cats)


# --------------------------------------------------------- approximate fit
def approx_quartiles(df: DataFrame, columns: list[str], relative_error: float = 1e-4) -> DataFrame:
    """q25, median and q75 of each column with bounded rank error, plus exact present counts."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n__{i}"),
                 approx_quantile(F.col(c), [0.25, 0.5, 0.75], relative_error).alias(f"q__{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n__{i}").alias("present"),
                        F.col(f"q__{i}")[0].alias("q25"), F.col(f"q__{i}")[1].alias("median"),
                        F.col(f"q__{i}")[2].alias("q75"))
               for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*structs)))


def long_form(df: DataFrame, keys: list[str], columns: dict[str, Column],
              name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and named expression: ``keys``, name, value."""
    structs = [F.struct(F.lit(n).alias(name), e.cast("double").alias(value))
               for n, e in columns.items()]
    return df.select(*keys, F.inline(F.array(*structs)))
