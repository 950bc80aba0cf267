"""Distributed global ranks and prefix sums.

A window with no partition key (or one per label) sends every row to one
task.  These helpers instead range-partition the rows on the ordering,
number or sum them inside each range partition, and add per-partition
offsets computed from a small table of partition totals (one row per range
partition and group, so its size is bounded by the partition count plus the
number of groups).  The range-partitioned table is checkpointed first, so
its sampled boundaries are fixed for both passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

_PID = "__range_pid"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sums(df: DataFrame, within: list[str], order: list[str | Column],
                weights: dict[str, Column], num_partitions: int | None = None,
                checkpoint: bool = True) -> DataFrame:
    """Add ``<name>`` = sum of the weight over rows strictly before each row.

    Rows are ordered by ``order`` inside each ``within`` group; the order must
    be total (unique per group) for "strictly before" to be well defined.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w_cols = {f"__w_{k}": v for k, v in weights.items()}
    base = df.withColumns(w_cols)
    ranged = base.repartitionByRange(_partitions(df, num_partitions),
                                     *[F.col(c) for c in within], *order_cols)
    if checkpoint:
        ranged = materialize(ranged)
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    local_w = (Window.partitionBy(_PID, *within).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumns({f"__l_{k}": F.coalesce(F.sum(f"__w_{k}").over(local_w), F.lit(0))
                                for k in weights})
    totals = ranged.groupBy(_PID, *within).agg(*[F.sum(f"__w_{k}").alias(f"__t_{k}")
                                                 for k in weights])
    off_w = (Window.partitionBy(*within).orderBy(_PID)
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(F.col(_PID).alias("__o_pid"),
                            *[F.col(c).alias(f"__o_key_{i}") for i, c in enumerate(within)], *[
        F.coalesce(F.sum(f"__t_{k}").over(off_w), F.lit(0)).alias(f"__o_{k}") for k in weights])
    # One row per range partition and group: bounded by partitions + groups.
    cond = F.col(_PID) == F.col("__o_pid")
    for i, c in enumerate(within):
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_key_{i}"))
    out = local.join(F.broadcast(offsets), cond, "inner").drop(
        "__o_pid", *[f"__o_key_{i}" for i in range(len(within))])
    out = out.withColumns({k: F.col(f"__o_{k}") + F.col(f"__l_{k}") for k in weights})
    drop = [_PID] + [f"__{p}_{k}" for k in weights for p in ("w", "l", "o")]
    return out.drop(*drop)


def row_index(df: DataFrame, within: list[str], order: list[str | Column],
              name: str = "row_idx", num_partitions: int | None = None,
              checkpoint: bool = True) -> DataFrame:
    """0-based consecutive row number in ``order`` inside each ``within`` group."""
    return prefix_sums(df, within, order, {name: F.lit(1).cast("long")},
                       num_partitions, checkpoint)
