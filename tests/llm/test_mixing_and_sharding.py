"""Source mixes near their targets, and shards that all hold the same mixture."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import mix, word_count
from riskloom.llm.sharding import assign_shards

SCHEMA = "id long, source string, size long"


def shared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, left = {}, set(names), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weight[s] / total for s in free}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(s, int(rng.paretovariate(1.1) * 40)) for s in ["hot"] * 900 + ["a", "b", "é"] * 150 + ["tiny"] * 30 + [None] * 80]
    made += [("a", 0), ("void", 0)]
    return [(i, s, n) for i, (s, n) in enumerate(made)] + [(5, "hot", 77)] * 3 + [(None, "b", 9)]


def test_mix_meets_its_targets(spark, rows):
    found = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets, taken = shared(sizes), Counter()
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 3 and abs(r["copies"] - r["rate"]) < 1
        taken[r["source"]] += r["copies"] * r["size"]
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=1)
    again = mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_no_rows_to_mix(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_word_count(spark):
    texts = [(None, 0), ("", 0), (" \t\n", 0), ("a b", 2), (" a b\nc ", 2), ("x", 1)]
    found = spark.createDataFrame(texts, "text string, n long").select(word_count(F.col("text")).alias("c"), "n").collect()
    assert all(r["c"] == r["n"] for r in found)


@pytest.mark.parametrize("shards", [7, 24])
def test_shards_are_even_and_proportional(spark, rows, shards):
    table = spark.createDataFrame(rows, SCHEMA)
    found = assign_shards(table, shards).collect()
    assert Counter((r["id"], r["source"], r["size"]) for r in found) == Counter(rows)
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, counts in mixture.items():
        fair = sum(counts.values()) / shards
        assert all(abs(counts[i] - fair) < 2 for i in range(shards)), source
    again = assign_shards(table.repartition(3), shards).collect()
    placed = [Counter((r["id"], r["source"], r["shard"], r["slot"]) for r in rows) for rows in (found, again)]
    assert placed[0] == placed[1]


def test_fewer_rows_than_shards(spark):
    found = assign_shards(spark.createDataFrame([(1, "a", 1), (2, None, 2)], SCHEMA), 24).collect()
    assert sorted(r["slot"] for r in found) == [0, 0] and len({r["shard"] for r in found}) == 2
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
