"""Scores to observed rates: one never-falling curve per group."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monotone_rates(points: DataFrame, scores: DataFrame, group: str) -> DataFrame:
    """Add ``rate`` to ``scores``: the isotonic regression of ``points`` at each ``score``.

    ``points`` hold ``score``, ``label`` and ``weight``; only positive weights count.  Rates are linear
    between the scores of points and constant beyond them, and NULL for a group without points.
    Groups are few (model runs): each gets a fit of its own.  Equal scores are merged first, and
    every partition pools its points before the driver sees the pools that are left.
    """
    curve = points.where(F.col("weight") > 0).groupBy(group, "score").agg(
        (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("label"), F.sum("weight").alias("weight"))
    fit = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="rate")
    names = [r[0] for r in points.where(F.col("weight") > 0).select(group).distinct().collect()]
    out = scores.where(~F.col(group).isin(names)).withColumn("rate", F.lit(None).cast("double"))
    for name in sorted(names):
        model = fit.fit(curve.where(F.col(group) == name))
        out = out.unionByName(model.transform(scores.where(F.col(group) == name)))
    return out
