"""Fitted column statistics: exact and approximate quantiles, means, modes.

:func:`distributed_quantiles`, :func:`wide_quantiles` and :func:`most_frequent_values` never
hold a column's values in one task; :func:`approx_quantile` gives bounded rank error in
one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import prefix_sums
from riskloom.session import materialize

#: Code of a missing value, below those of all numbers.
MISSING = np.iinfo(np.int64).min
#: Bits of the codes that one pass over the rows settles.
_DIGIT = 11


def approx_quantile(col: Column, probs: list[float], relative_error: float = 0.001) -> Column:
    """Greenwald-Khanna quantiles: actual values with rank error at most ``relative_error * n``."""
    accuracy = int(max(1, round(1.0 / relative_error)))
    return F.percentile_approx(col, F.array(*[F.lit(float(p)) for p in probs]), F.lit(accuracy))


def long_values(df: DataFrame, columns: list[str], keys: list[str] = (),
                name: str = "column_name", value: str = "value") -> DataFrame:
    """Stack ``columns`` into (keys..., column_name, value) rows; NULLs dropped."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
               for c in columns]
    return df.select(*keys, F.inline(F.array(*structs))).where(F.col(value).isNotNull())


def value_range(value: Column) -> Column:
    """Number of the range that a value lies in: ranges are in the order of their values, each about 1% wide.

    There are under 300,000 of them, whatever the values.
    """
    infinite = F.abs(value) == float("inf")
    size = F.when(infinite, F.lit(200_000)).otherwise(F.floor(F.log2(F.abs(value)) * 64).cast("int") + 100_000)
    return (F.when(F.isnan(value), F.lit(300_000)).when(value == 0, F.lit(0))
            .when(value > 0, size).otherwise(-size))


def distributed_quantiles(long: DataFrame, group_cols: list[str], probs: list[float],
                          value: str = "value") -> DataFrame:
    """Exact linear-interpolated quantiles (position p*(n-1)) per group, without holding a
    group in one task.

    ``long`` is read twice.  First the values of each narrow range are counted, which tells in
    which range each target rank lies.  Only the values of these ranges are then
    counted one by one and ranked by a range-partitioned prefix sum.  Returns group columns, ``n`` and a
    ``quantiles`` array aligned with ``probs``; NaN results (the mean of
    opposite infinities) are NULL.
    """
    ranged = long.select(*group_cols, F.col(value), value_range(F.col(value).cast("double")).alias("__range"))
    ranges = materialize(ranged.groupBy(*group_cols, "__range").agg(F.count(F.lit(1)).alias("__c")))
    # A group has a bounded number of ranges, so these windows are small.
    whole = Window.partitionBy(*group_cols)
    ranges = ranges.withColumns({
        "n": F.sum("__c").over(whole),
        "__upto": F.sum("__c").over(whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0))})
    prob_arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                         for i, p in enumerate(probs)])
    pos = F.col("t.p") * (F.col("n") - 1)
    sides = F.array(F.struct(F.lit(0).alias("side"), F.floor(pos).cast("long").alias("rank")),
                    F.struct(F.lit(1).alias("side"), F.ceil(pos).cast("long").alias("rank")))
    first = F.col("__upto") - F.col("__c")
    # One row per group, probability and side from here on: a small broadcast.
    targets = materialize(
        ranges.withColumn("t", F.explode(prob_arr)).withColumn("s", F.explode(sides))
        .where((first <= F.col("s.rank")) & (F.col("s.rank") < F.col("__upto")))
        .select(*[F.col(g).alias(f"__t_{g}") for g in group_cols], F.col("__range").alias("__t_range"), "n",
                F.col("t.i").alias("__i"), (pos - F.floor(pos)).alias("__frac"), F.col("s.side").alias("__side"),
                (F.col("s.rank") - first).alias("__rank")))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__t_{g}")) for g in group_cols],
                  F.col("__range") == F.col("__t_range"))
    places = [*group_cols, "__range"]
    counts = ranged.join(F.broadcast(targets), same, "left_semi").groupBy(*places, value).agg(
        F.count(F.lit(1)).alias("__c"))
    ranked = prefix_sums(counts, places, [value], {"__before": F.col("__c")})
    joined = ranked.join(F.broadcast(targets), same & (F.col("__before") <= F.col("__rank"))
                         & (F.col("__rank") < F.col("__before") + F.col("__c")), "inner")
    picked = joined.select(*group_cols, "n", "__i", "__frac", "__side",
                           F.col(value).alias("__v"))
    per_prob = picked.groupBy(*group_cols, "n", "__i", "__frac").agg(
        F.max(F.when(F.col("__side") == 0, F.col("__v"))).alias("__a"),
        F.max(F.when(F.col("__side") == 1, F.col("__v"))).alias("__b"))
    # Beside an infinite lower value, the difference below would not be a number.
    q = F.when((F.col("__a") == F.col("__b")) | (F.col("__frac") == 0)
               | ((F.col("__a") == float("-inf")) & (F.col("__b") < float("inf"))),
               F.col("__a")).otherwise(
        F.col("__a") + (F.col("__b") - F.col("__a")) * F.col("__frac"))
    q = F.nanvl(q, F.lit(None).cast("double"))
    out = per_prob.groupBy(*group_cols, "n").agg(
        F.sort_array(F.collect_list(F.struct(F.col("__i"), q.alias("q")))).alias("__qs"))
    return out.select(*group_cols, "n", F.transform("__qs", lambda s: s["q"]).alias("quantiles"))


def ordered_codes(values: pa.Array) -> np.ndarray:
    """Integers in the order of some doubles: NULL lowest, NaN highest."""
    x = values.fill_null(0.0).to_numpy(zero_copy_only=False) + 0.0  # no negative zero
    x[np.isnan(x)] = np.nan
    bits = x.view(np.int64)
    out = bits ^ ((bits >> 63) & np.iinfo(np.int64).max)
    out[values.is_null().to_numpy(zero_copy_only=False)] = MISSING
    return out


def _tally(known: dict[int, np.ndarray], shift: int):
    """Stage that counts the next digit of the codes that begin like a wanted one, by column."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {i: np.zeros(len(heads) << _DIGIT, np.int64) for i, heads in known.items()}
        for batch in batches:
            codes = ordered_codes(batch.column(0).flatten()).reshape(batch.num_rows, -1)
            for i, heads in known.items():
                mine = codes[:, i]
                # With its sign bit turned, a code is in order as an unsigned number too.
                mine = mine[mine != MISSING].view(np.uint64) ^ np.uint64(1 << 63)
                digits = mine >> np.uint64(shift)
                head = digits >> np.uint64(_DIGIT)
                place = np.minimum(np.searchsorted(heads, head), len(heads) - 1)
                found = heads[place] == head
                at = (place[found] << _DIGIT) + (digits[found] & np.uint64((1 << _DIGIT) - 1)).astype(np.int64)
                counts[i] += np.bincount(at, minlength=len(counts[i]))
        for i, found in counts.items():
            yield pa.RecordBatch.from_pydict({"position": pa.array([i], pa.int32()), "counts": [found.tobytes()]})
    return tally


def _settle(known: dict[int, np.ndarray], wanted: dict[int, tuple[np.ndarray, np.ndarray]]):
    """Stage that finds each wanted rank's next digit, and its rank among the codes that share it."""
    def settle(table: pa.Table) -> pa.Table:
        i = table.column("position")[0].as_py()
        upto = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts")).reshape(-1, 1 << _DIGIT).cumsum(axis=1)
        heads, ranks = [], []
        for head, rank in zip(*wanted[i]):
            row = upto[np.searchsorted(known[i], head)]
            digit = int(np.searchsorted(row, rank, side="right"))
            heads.append((int(head) << _DIGIT | digit) - (1 << 63))
            ranks.append(int(rank - (row[digit - 1] if digit else 0)))
        return pa.table({"position": pa.array([i], pa.int32()), "heads": pa.array([heads], pa.list_(pa.int64())),
                         "ranks": pa.array([ranks], pa.list_(pa.int64()))})
    return settle


def wide_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None] | None]:
    """Exact linear-interpolated quantiles (position p*(n-1)) of the present values of many columns.

    The values stay where they are: each pass over ``df`` counts the next bits of those that can still
    be at a wanted rank, and only these counts move.  None for a column without values.
    """
    rows = df.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("values"))
    sizes = df.agg(*[F.count(c).alias(f"n__{i}") for i, c in enumerate(columns)]).first()
    places = {i: np.array(probs, float) * (n - 1) for i, n in enumerate(sizes) if n}
    wanted = {i: (np.zeros(2 * len(probs), np.uint64), np.concatenate((np.floor(at), np.ceil(at))).astype(np.int64))
              for i, at in places.items()}
    left = 66  # the digits of 64 bits
    while left and wanted:
        left -= _DIGIT
        known = {i: np.unique(heads) for i, (heads, _) in wanted.items()}
        found = rows.mapInArrow(_tally(known, left), "position int, counts binary").groupBy("position").applyInArrow(
            _settle(known, wanted), "position int, heads array<long>, ranks array<long>").collect()  # one row per column
        wanted = {r["position"]: ((np.array(r["heads"], np.int64)).view(np.uint64) ^ np.uint64(1 << 63),
                                  np.array(r["ranks"])) for r in found}
    out: dict[str, list[float | None] | None] = dict.fromkeys(columns)
    for i, (codes, _) in wanted.items():
        codes = (codes ^ np.uint64(1 << 63)).view(np.int64)
        low, high = (codes ^ ((codes >> 63) & np.iinfo(np.int64).max)).view(float).reshape(2, -1).tolist()
        out[columns[i]] = [_between(a, b, p - np.floor(p)) for a, b, p in zip(low, high, places[i])]
    return out


def _between(a: float, b: float, share: float) -> float | None:
    """The value at ``share`` of the way from a to b; None if that is no number."""
    # Beside an infinite lower value, the difference below would not be a number.
    value = a if a == b or share == 0 or a == -np.inf and b < np.inf else a + (b - a) * share
    return None if np.isnan(value) else float(value)


def most_frequent_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, most_frequent) per column: the commonest non-NULL value, the smallest on ties.

    Counts per value come first, so no task holds all the values of a column.
    """
    counts = long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("most_frequent"))
