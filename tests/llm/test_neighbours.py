"""Exact top-k search against scoring all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.neighbours import top_matches


@pytest.mark.parametrize("query_block", [3, 4096])
def test_matches_all_pairs(spark, query_block):
    rng = random.Random(6)
    vectors = {i: [rng.gauss(0, 0.3) for _ in range(8)] for i in range(120)}
    vectors |= {200 + i: vectors[7] for i in range(40)} | {300: [0.0] * 8, 301: [100.0] * 8, 302: [1.0] * 3, 303: [2.0] * 3}
    odd = {400: None, 401: [None] + [1.0] * 7, 402: [math.nan] * 8, 403: [math.inf] * 8, None: [1.0] * 8}
    table = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, id int")
    found = top_matches(table, F.col("vec_id") % 7 == 0, query_block=query_block).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in [i for i in whole if i % 7 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_no_vectors(spark):
    assert top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).count() == 0


def test_a_repeated_query_is_asked_once(spark):
    rows = [(i, [float(i), 1.0]) for i in (5, 6, 7, 8)] + [(8, [8.0, 1.0])] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (1, 4096):
        found = top_matches(table, F.col("vec_id") >= 7, query_block=block).orderBy("query_id", "rank").collect()
        assert [(r["query_id"], r["vec_id"]) for r in found] == [(7, 8), (7, 8), (7, 8), (7, 6), (7, 5), (8, 7), (8, 6), (8, 5)]
