"""Duplicate profiles: records whose raw features are all equal.

Two records match when every key value is equal, missing equals missing and
text compares exactly.  Grouping uses the key columns themselves (never a
hash of them), so NULL and -1 stay distinct.

Skew: one blank profile can hold a large share of all rows.  Group
statistics are computed with a hash aggregate (map-side partial
aggregation collapses the hot key before the shuffle).  One join gives them back to
the records: Spark broadcasts the statistics if they turn out small, and otherwise
splits a partition that a hot key fills, since each key has a single row on the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schema as S

KEY_PREFIX = "__key_"


def null_safe_join(left: DataFrame, right: DataFrame, key_cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on NULL-safe equality of ``key_cols``; the right side's key copies are dropped."""
    renamed = right.withColumnsRenamed({c: KEY_PREFIX + c for c in key_cols})
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(renamed[KEY_PREFIX + c]) for c in key_cols])
    return left.join(renamed, cond, how).drop(*[KEY_PREFIX + c for c in key_cols])


def group_stats(records: DataFrame, key_cols: list[str], by: list[str] = (),
                extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (by, key): smallest record id and distinct-record count, plus extras."""
    aggs = [F.min(S.ID).alias("duplicates_group"), F.count(F.lit(1)).alias("group_rows")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return records.groupBy(*by, *key_cols).agg(*aggs)


def attach_by_key(records: DataFrame, stats: DataFrame, key_cols: list[str],
                  by: list[str] = ()) -> DataFrame:
    """Attach per-key statistics (one row for each key of the records) to every record."""
    return null_safe_join(records, stats, [*by, *key_cols])


def with_duplicate_groups(records: DataFrame, key_cols: list[str] = S.RAW_FEATURES,
                          by: list[str] = (), extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ``duplicates_group`` (smallest record id of the group) and ``group_rows``."""
    return attach_by_key(records, group_stats(records, key_cols, by, extra), key_cols, by)


def keep_last(records: DataFrame, key_cols: list[str] = S.RAW_FEATURES,
              order_col: str = S.ID, carry: list[str] = (S.ID, S.LABEL)) -> DataFrame:
    """One record per key: the one with the largest ``order_col`` (file order stand-in)."""
    # Plain values, not a struct of them, keep this a hash aggregate.
    picked = [F.max(c).alias(f"__kept_{c}") if c == order_col
              else F.max_by(c, order_col).alias(f"__kept_{c}") for c in carry]
    return records.groupBy(*key_cols).agg(*picked).select(
        *[F.col(f"__kept_{c}").alias(c) for c in carry])


def group_size_profile(records: DataFrame, key_cols: list[str] = S.RAW_FEATURES) -> DataFrame:
    """How many groups, records and defaults there are for each group size."""
    per_group = records.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_if(F.col(S.LABEL) == 1).alias("defaults"))
    return per_group.groupBy("group_size").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("group_size").alias("records"),
        F.sum("defaults").alias("defaults"))


def label_conflicts(records: DataFrame, key_cols: list[str] = S.RAW_FEATURES) -> DataFrame:
    """Groups holding both labels, with size, defaults and the label of the last record."""
    per_group = records.groupBy(*key_cols).agg(
        F.min(S.ID).alias("duplicates_group"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(S.LABEL) == 1).alias("defaults"),
        F.max_by(F.col(S.LABEL), F.col(S.ID)).alias("last_label"))
    return (per_group.where((F.col("defaults") > 0) & (F.col("defaults") < F.col("records")))
            .select("duplicates_group", "records", "defaults", "last_label"))
