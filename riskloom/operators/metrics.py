"""Classification metrics as grouped aggregates.

Decision metrics share one pass of conditional counts.  The exact weighted
ROC AUC first collapses rows to one per distinct score (map-side partial
aggregation), then needs, for each score, the negative weight strictly
below it: a prefix sum computed distributed by range partitioning (no
single-task window).  The binned variant replaces the prefix sum by a
fixed-size histogram: one pass, bounded state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arith import safe_ratio
from riskloom.operators.ranking import prefix_sums


def array_mean(arr: Column) -> Column:
    """Arithmetic mean of a numeric array (left-to-right sum divided by its size)."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def array_spread(arr: Column) -> Column:
    """Largest minus smallest element."""
    return F.array_max(arr) - F.array_min(arr)


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                     decision: str = "decision") -> DataFrame:
    """tp, fp, fn, tn per group."""
    y, d = F.col(label), F.col(decision)
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (d == 1)).alias("tp"),
        F.count_if((y == 0) & (d == 1)).alias("fp"),
        F.count_if((y == 1) & (d == 0)).alias("fn"),
        F.count_if((y == 0) & (d == 0)).alias("tn"))


def decision_metric_columns() -> dict[str, Column]:
    """Accuracy, balanced accuracy, decision AUC, precision, recall, F1 from counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    tpr = safe_ratio(tp, tp + fn)
    tnr = safe_ratio(tn, tn + fp)
    balanced = (tpr + tnr) / 2
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "balanced_accuracy": balanced,
        "decision_auc": balanced,  # AUC of 0/1 decisions equals balanced accuracy
        "precision": safe_ratio(tp, tp + fp),
        "recall": tpr,
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def decision_metrics(df: DataFrame, group_cols: list[str], label: str = "label",
                     decision: str = "decision") -> DataFrame:
    counts = confusion_counts(df, group_cols, label, decision)
    return counts.withColumns(decision_metric_columns())


def classification_report(df: DataFrame, group_cols: list[str], label: str = "label",
                          decision: str = "decision") -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows."""
    c = confusion_counts(df, group_cols, label, decision)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, n)
    null = F.lit(None).cast("double")

    def wavg(a0, a1):
        return safe_ratio(a0 * s0 + a1 * s1, n)

    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", null, null, acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    ]
    structs = [F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))
               for name, p, r, f, s in rows]
    return c.select(*group_cols, F.inline(F.array(*structs)))


def weighted_auc(df: DataFrame, group_cols: list[str], score: str = "score",
                 label: str = "label", weight: str | None = "weight") -> DataFrame:
    """Exact weighted ROC AUC per group; ties count half; NULL for a one-class group.

    Labels are rounded to 0/1 first.  Returns group columns, ``auc``,
    ``positives`` and ``negatives`` (record counts).
    """
    y = F.round(F.col(label)).cast("int")
    w = F.coalesce(F.col(weight).cast("double"), F.lit(1.0)) if weight else F.lit(1.0)
    per_score = (df.select(*group_cols, F.col(score).alias("__s"), y.alias("__y"), w.alias("__w"))
                 .groupBy(*group_cols, "__s")
                 .agg(F.sum(F.when(F.col("__y") == 1, F.col("__w")).otherwise(0.0)).alias("__pw"),
                      F.sum(F.when(F.col("__y") == 0, F.col("__w")).otherwise(0.0)).alias("__nw"),
                      F.count_if(F.col("__y") == 1).alias("__pn"),
                      F.count_if(F.col("__y") == 0).alias("__nn")))
    below = prefix_sums(per_score, group_cols, ["__s"], {"__nbelow": F.col("__nw")})
    agg = below.groupBy(*group_cols).agg(
        F.sum(F.col("__pw") * (F.col("__nbelow") + F.col("__nw") / 2)).alias("__num"),
        F.sum("__pw").alias("__P"), F.sum("__nw").alias("__N"),
        F.sum("__pn").alias("positives"), F.sum("__nn").alias("negatives"))
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0),
                 F.col("__num") / (F.col("__P") * F.col("__N")))
    return agg.select(*group_cols, auc.alias("auc"), "positives", "negatives")


def binned_auc(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label",
               weight: str | None = "weight", bins: int = 1 << 16) -> DataFrame:
    """Approximate weighted AUC from a fixed score histogram over [0, 1].

    One aggregation pass; pairs within a bin count half, so the error is at
    most half the share of positive-negative weight pairs sharing a bin.
    """
    y = F.round(F.col(label)).cast("int")
    w = F.coalesce(F.col(weight).cast("double"), F.lit(1.0)) if weight else F.lit(1.0)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = (df.select(*group_cols, b.alias("__b"), y.alias("__y"), w.alias("__w"))
            .groupBy(*group_cols, "__b")
            .agg(F.sum(F.when(F.col("__y") == 1, F.col("__w")).otherwise(0.0)).alias("__pw"),
                 F.sum(F.when(F.col("__y") == 0, F.col("__w")).otherwise(0.0)).alias("__nw"),
                 F.count_if(F.col("__y") == 1).alias("__pn"),
                 F.count_if(F.col("__y") == 0).alias("__nn")))
    # At most `bins` rows per group: a per-group window over the histogram is bounded.
    wspec = (Window.partitionBy(*group_cols).orderBy("__b")
             .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.withColumn("__nbelow", F.coalesce(F.sum("__nw").over(wspec), F.lit(0.0)))
    agg = hist.groupBy(*group_cols).agg(
        F.sum(F.col("__pw") * (F.col("__nbelow") + F.col("__nw") / 2)).alias("__num"),
        F.sum("__pw").alias("__P"), F.sum("__nw").alias("__N"),
        F.sum("__pn").alias("positives"), F.sum("__nn").alias("negatives"))
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0),
                 F.col("__num") / (F.col("__P") * F.col("__N")))
    return agg.select(*group_cols, auc.alias("auc"), "positives", "negatives")


def cv_summary(fold_auc: DataFrame, group_cols: list[str], auc: str = "auc",
               decimals: int = 5) -> DataFrame:
    """Mean and population deviation of fold scores rounded to ``decimals`` first."""
    r = F.round(F.col(auc), decimals)
    return fold_auc.groupBy(*group_cols).agg(
        F.round(F.avg(r), decimals).alias("cv_mean"),
        F.round(F.stddev_pop(r), decimals).alias("cv_std"))
