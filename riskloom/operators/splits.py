"""Leakage-safe fold and hold-out assignment.

All randomness is a seeded hash of the record id, so assignments do not
depend on partitioning.  Global ranks come from :mod:`riskloom.operators.ranking`
(range-partitioned, never a single-task window).

Group folds reproduce the classic greedy exactly: groups in order of size
(descending) then id, each into the fold holding the fewest records so far,
ties to the lowest fold.  For a run of equal-size groups the greedy choice
sequence is the merge of the folds' load progressions ``L_f + j*s``, which
is periodic between the points where another fold becomes lightest.  The
Spark driver derives that schedule from the histogram of group sizes (at
most a few segments per distinct size); each group then finds its fold from
its rank inside its size class, computed distributed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import schema as S
from riskloom.operators.duplicates import attach_by_key, group_stats
from riskloom.operators.ranking import row_index
from riskloom.session import materialize


def seeded_hash(seed: int, col: str = S.ID) -> Column:
    """A reproducible pseudo-random long per record."""
    return F.xxhash64(F.lit(int(seed)), F.col(col))


# ------------------------------------------------------------ greedy schedule
def class_schedule(loads: list[int], size: int, count: int) -> tuple[list[tuple], list[int]]:
    """Fold choices of ``count`` groups of ``size`` records, given current fold loads.

    Returns ``(segments, new_loads)``; a segment ``(start, length, pattern)``
    says that the groups ranked ``start .. start+length-1`` in this size class
    go to ``pattern[(rank - start) % len(pattern)]`` (0-based folds).
    """
    loads = list(loads)
    n_folds = len(loads)
    segments: list[tuple] = []
    k = 0
    levels = sorted(set(loads))
    for i, level in enumerate(levels):
        if k >= count:
            break
        active = [f for f in range(n_folds) if loads[f] <= level]
        first = {f: loads[f] + (-(-(level - loads[f]) // size)) * size for f in active}
        pattern = sorted(active, key=lambda f: (first[f] - level, f))
        if i + 1 < len(levels):
            span = levels[i + 1] - level
            windows, rem = divmod(span, size)
            full = windows * len(pattern)
            partial = [f for f in pattern if first[f] - level < rem]
        else:
            full, partial = count - k, []
        take = min(full, count - k)
        if take > 0:
            segments.append((k, take, pattern))
            k += take
        take = min(len(partial), count - k)
        if take > 0:
            segments.append((k, take, partial[:take]))
            k += take
    picks = [0] * n_folds
    for start, length, pattern in segments:
        rounds, rem = divmod(length, len(pattern))
        for j, f in enumerate(pattern):
            picks[f] += rounds + (1 if j < rem else 0)
    return segments, [loads[f] + size * picks[f] for f in range(n_folds)]


def greedy_schedule(histogram: list[tuple[int, int]], n_folds: int) -> list[tuple]:
    """Schedule rows ``(size, start, length, pattern)`` for a size histogram [(size, groups)]."""
    loads = [0] * n_folds
    rows = []
    for size, count in sorted(histogram, key=lambda t: -t[0]):
        segments, loads = class_schedule(loads, size, count)
        rows += [(size, start, length, pattern) for start, length, pattern in segments]
    return rows


def assign_group_folds(groups: DataFrame, n_folds: int = S.N_FOLDS, by: list[str] = (),
                       size_col: str = "group_rows", id_col: str = "duplicates_group") -> DataFrame:
    """Add ``fold`` (1-based) to a table of groups (one row per group) by the greedy rule."""
    hist = (groups.groupBy(*by, size_col).count().collect())  # one row per distinct size
    by_key: dict[tuple, list] = {}
    for r in hist:
        by_key.setdefault(tuple(r[c] for c in by), []).append((int(r[size_col]), int(r["count"])))
    schedule = [(*key, size, start, length, [p + 1 for p in pattern]) for key, h in by_key.items()
                for size, start, length, pattern in greedy_schedule(h, n_folds)]
    return _take_turns(groups, schedule, [*by, size_col], id_col)


def _take_turns(groups: DataFrame, schedule: list[tuple], within: list[str], id_col: str) -> DataFrame:
    """Add the ``fold`` that the schedule gives each group by its rank among those equal in ``within``.

    Schedule rows hold the values of ``within``, the first rank, the number of ranks, and the folds in turn.
    """
    fields = [T.StructField(f"__{c}", groups.schema[c].dataType) for c in within]
    turns = groups.sparkSession.createDataFrame(schedule, T.StructType(fields + [
        T.StructField("__start", T.LongType()), T.StructField("__len", T.LongType()),
        T.StructField("__pattern", T.ArrayType(T.IntegerType()))]))
    ranked = row_index(groups, within, [id_col], name="__rank")
    cond = (F.col("__rank") >= F.col("__start")) & (F.col("__rank") < F.col("__start") + F.col("__len"))
    for c in within:
        cond = cond & ranked[c].eqNullSafe(turns[f"__{c}"])
    # A handful of rows per distinct group size, so the broadcast is small.
    turn = F.pmod(F.col("__rank") - F.col("__start"), F.size("__pattern")) + 1
    return ranked.join(F.broadcast(turns), cond).select(
        *[ranked[c] for c in groups.columns], F.element_at("__pattern", turn.cast("int")).alias("fold"))


def balanced_schedule(histogram: list[tuple[int, int, int]], n_folds: int) -> list[tuple]:
    """Schedule rows (size, positives, start, length, folds) for groups counted as (size, positives, groups).

    Groups of both labels are dealt out first, in turn.  Those of one label then go to the folds with the
    fewest records of that label, largest first, which evens out what came before.
    """
    rows, loads = [], [[0] * n_folds, [0] * n_folds]  # records without and with the label
    totals = [max(1, sum((s - p) * g for s, p, g in histogram)), max(1, sum(p * g for _, p, g in histogram))]
    for size, positives, count in sorted(histogram, key=lambda h: (h[1] in (0, h[0]), -h[0], h[1])):
        if positives in (0, size):
            label = int(positives > 0)
            segments, loads[label] = class_schedule(loads[label], size, count)
        else:
            turns = sorted(range(n_folds), key=lambda f: (sum(loads[i][f] / totals[i] for i in (0, 1)), f))
            segments = [(0, count, turns)]
            for place, f in enumerate(turns):
                taken = count // n_folds + (place < count % n_folds)
                loads[0][f] += taken * (size - positives)
                loads[1][f] += taken * positives
        rows += [(size, positives, start, length, [f + 1 for f in folds]) for start, length, folds in segments]
    return rows


def balanced_group_kfold(records: DataFrame, key_cols: list[str] = S.RAW_FEATURES, n_folds: int = S.N_FOLDS,
                         label: str = S.LABEL) -> DataFrame:
    """Records with a ``fold`` from 1 that keeps groups of equal keys whole and spreads each 0/1 label evenly.

    Folds differ by less than two of the largest groups in either label, as long as groups
    of a single label are enough to even out the mixed ones.
    """
    stats = materialize(group_stats(records, key_cols, extra={"positives": F.sum(F.col(label).cast("long"))}))
    counted = stats.groupBy("group_rows", "positives").count().collect()  # one row per distinct size and mixture
    groups = _take_turns(stats, balanced_schedule([tuple(r) for r in counted], n_folds),
                         ["group_rows", "positives"], "duplicates_group")
    return attach_by_key(records, groups, key_cols)


def group_kfold(records: DataFrame, key_cols: list[str] = S.RAW_FEATURES,
                n_folds: int = S.N_FOLDS, by: list[str] = ()) -> DataFrame:
    """Records with ``duplicates_group``, ``group_rows`` and a group-respecting ``fold``."""
    stats = materialize(group_stats(records, key_cols, by))
    stats = assign_group_folds(stats, n_folds, by)
    return attach_by_key(records, stats, key_cols, by)


# ------------------------------------------------------- seeded hash splits
def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}


def stratified_holdout(df: DataFrame, test_size: float = 0.2, seed: int = S.FOLD_SEED,
                       label: str = S.LABEL, name: str = "holdout") -> DataFrame:
    """Flag a label-stratified, seeded share of rows as held out.

    The total is ``ceil(test_size * n)``; each class gets ``floor`` of its
    share plus one for the classes with the largest remainders, so every
    class count is within 1 of its exact share.
    """
    counts = _class_counts(df, label)
    frac = Fraction(str(test_size))
    n = sum(counts.values())
    total = math.ceil(frac * n)
    quota = {c: math.floor(frac * m) for c, m in counts.items()}
    extra = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(frac * counts[c] - quota[c]),
                                          (c is None, c)))
    for c in order[:max(0, extra)]:
        quota[c] += 1
    ranked = row_index(df.withColumn("__h", seeded_hash(seed)), [label], ["__h", S.ID],
                       name="__rank")
    q = F.lit(None).cast("long")
    for c, v in quota.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        q = F.when(cond, F.lit(v)).otherwise(q) if v is not None else q
    return ranked.withColumn(name, F.col("__rank") < q).drop("__h", "__rank")


def stratified_kfold(df: DataFrame, n_folds: int = S.N_FOLDS, seed: int = S.FOLD_SEED,
                     label: str = S.LABEL) -> DataFrame:
    """Seeded folds 1..k whose per-class counts differ by at most one.

    Classes continue the rotation where the previous class stopped, so
    total fold sizes stay balanced too.
    """
    counts = _class_counts(df, label)
    offsets, acc = {}, 0
    for c in sorted(counts, key=lambda v: (v is None, v)):
        offsets[c] = acc
        acc += counts[c]
    ranked = row_index(df.withColumn("__h", seeded_hash(seed)), [label], ["__h", S.ID],
                       name="__rank")
    off = F.lit(0).cast("long")
    for c, v in offsets.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        off = F.when(cond, F.lit(v)).otherwise(off)
    fold = (F.pmod(F.col("__rank") + off, F.lit(n_folds)) + 1).cast("int")
    return ranked.withColumn("fold", fold).drop("__h", "__rank")


def shuffled_kfold(df: DataFrame, n_folds: int = S.N_FOLDS, seed: int = S.FOLD_SEED) -> DataFrame:
    """Seeded folds 1..k of near-equal size, ignoring labels and groups."""
    ranked = row_index(df.withColumn("__h", seeded_hash(seed)), [], ["__h", S.ID],
                       name="__rank")
    fold = (F.pmod(F.col("__rank"), F.lit(n_folds)) + 1).cast("int")
    return ranked.withColumn("fold", fold).drop("__h", "__rank")
