"""MLlib classifiers with the scoring presets' settings, and their inputs and scores.

Fold-seed fits are independent Spark jobs; a small thread pool submits them
concurrently so the cluster stays busy while each fit's jobs are small.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize

#: Rows per partition of a training matrix.
FIT_ROWS = 50_000


def fit_ready(matrix: DataFrame, row_bound: int, id_col: str = "record_id") -> DataFrame:
    """Stage a matrix for fitting, its rows in a fixed order in partitions of a useful size.

    Learners sample rows by their place in a partition, and a shuffle leaves that place
    to chance; with the order fixed, equal seeds give equal models.
    """
    n = row_bound // FIT_ROWS + 1
    return materialize(matrix.repartition(n, id_col).sortWithinPartitions(id_col))


def assemble(df: DataFrame, inputs: list[str], label: str | None = None, out: str = "features") -> DataFrame:
    """Add the feature vector (and a double ``label``) for MLlib."""
    doubles = {f"__in_{c}": F.col(c).cast("double") for c in inputs}
    vec = VectorAssembler(inputCols=list(doubles), outputCol=out, handleInvalid="keep").transform(
        df.withColumns(doubles)).drop(*doubles)
    return vec.withColumn("label", F.col(label).cast("double")) if label else vec


def positive_probability(model, df: DataFrame, out: str = "probability_1") -> DataFrame:
    """Positive-class probability, or the 0/1 prediction as a double for models without one."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        return scored.withColumn(out, vector_to_array(F.col("probability"))[1])
    return scored.withColumn(out, F.col("prediction").cast("double"))


def random_forest(seed: int, num_trees: int = 120, max_depth: int = 15,
                  impurity: str = "gini") -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, impurity=impurity,
                                  featureSubsetStrategy="sqrt", seed=seed)


def l2_logistic(n_rows: int, c: float = 1.0, penalty: str = "l2") -> LogisticRegression:
    """Minimises ``C * sum(log-loss) + |w|^2 / 2`` (``penalty='l2'``) or
    ``C * sum(log-loss) + |w|_1`` (``penalty='l1'``); the intercept is unpenalised.

    MLlib minimises ``mean(log-loss) + regParam * (a |w|_1 + (1 - a) |w|^2 / 2)``,
    so ``regParam = 1 / (C * n)`` with ``a`` = 0 or 1; ``standardization=False``
    keeps the penalty on the raw coefficients.
    """
    if penalty not in ("l1", "l2"):
        raise ValueError(f"penalty must be 'l1' or 'l2', not {penalty!r}")
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n_rows),
                              elasticNetParam=1.0 if penalty == "l1" else 0.0,
                              standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)


def run_parallel(tasks: list, fn, workers: int = 16) -> list:
    """Run independent fits concurrently (each one submits its own Spark jobs)."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(fn, tasks))
