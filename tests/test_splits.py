"""Fold assignment: the bulk greedy schedule equals the one-by-one greedy rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.operators import splits as SP


def greedy_one_by_one(groups: list[tuple[int, int]], n_folds: int) -> dict[int, int]:
    """Reference: groups (id, size) largest first, ties by id, into the lightest fold."""
    loads = [0] * n_folds
    out = {}
    for gid, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        f = min(range(n_folds), key=lambda i: (loads[i], i))
        out[gid] = f
        loads[f] += size
    return out


def schedule_assign(groups: list[tuple[int, int]], n_folds: int) -> dict[int, int]:
    hist: dict[int, int] = {}
    for _, size in groups:
        hist[size] = hist.get(size, 0) + 1
    sched = SP.greedy_schedule(list(hist.items()), n_folds)
    by_size: dict[int, list[int]] = {}
    for gid, size in sorted(groups):
        by_size.setdefault(size, []).append(gid)
    out = {}
    for size, start, length, pattern in sched:
        for k in range(start, start + length):
            out[by_size[size][k]] = pattern[(k - start) % len(pattern)]
    return out


def test_schedule_matches_one_by_one_greedy():
    rng = random.Random(7)
    for trial in range(200):
        n = rng.randint(1, 120)
        sizes = [rng.choice([1, 1, 1, 2, 2, 3, 5, 40]) for _ in range(n)]
        if trial % 5 == 0:
            sizes[0] = rng.randint(50, 300)  # one hot group
        groups = [(rng.randint(0, 10_000) * 1000 + i, s) for i, s in enumerate(sizes)]
        k = rng.choice([2, 3, 5])
        assert schedule_assign(groups, k) == greedy_one_by_one(groups, k)


def test_group_kfold_keeps_groups_whole(spark):
    # Invented rows: key (a, b) with a hot key holding most records and NULL keys.
    rows = [(i, 1.0, None) for i in range(60)] + [(100 + i, float(i % 7), 2.0) for i in range(40)]
    df = spark.createDataFrame(rows, "record_id long, a double, b double")
    out = SP.group_kfold(df, key_cols=["a", "b"], n_folds=5)
    got = {r["record_id"]: (r["duplicates_group"], r["fold"]) for r in out.collect()}
    assert len(got) == 100
    folds_per_group: dict[int, set] = {}
    for gid, fold in got.values():
        folds_per_group.setdefault(gid, set()).add(fold)
    assert all(len(f) == 1 for f in folds_per_group.values())
    expected = greedy_one_by_one([(g, sum(1 for v in got.values() if v[0] == g))
                                  for g in folds_per_group], 5)
    assert {g: next(iter(f)) - 1 for g, f in folds_per_group.items()} == expected


def test_stratified_and_shuffled_folds_balance(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(503)]
    df = spark.createDataFrame(rows, "record_id long, default_12m int")
    strat = SP.stratified_kfold(df, 5, seed=1).groupBy("default_12m", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in strat if r["default_12m"] == label]
        assert max(counts) - min(counts) <= 1
    shuf = SP.shuffled_kfold(df, 5, seed=1).groupBy("fold").count().collect()
    counts = [r["count"] for r in shuf]
    assert max(counts) - min(counts) <= 1 and sum(counts) == 503
    again = SP.shuffled_kfold(df.repartition(7), 5, seed=1)
    first = SP.shuffled_kfold(df, 5, seed=1)
    assert sorted(again.collect()) == sorted(first.collect())


def test_stratified_holdout_quota(spark):
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(331)]
    df = spark.createDataFrame(rows, "record_id long, default_12m int")
    out = SP.stratified_holdout(df, 0.2, seed=3)
    held = out.where(F.col("holdout"))
    assert held.count() == 67  # ceil(0.2 * 331)
    for label in (0, 1):
        n_c = df.where(F.col("default_12m") == label).count()
        h_c = held.where(F.col("default_12m") == label).count()
        assert abs(h_c - 0.2 * n_c) < 1
