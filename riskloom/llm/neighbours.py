"""Exact top-k search by inner product with a pivot table.

Vectors of whole numbers have ``2 * inner product = |q|^2 + |x|^2 - distance^2``.
Distances to a few pivots, computed once for each vector, bound the distance of
any pair from below (by the triangle inequality) and so its inner product from above.  Candidates
are evaluated in order of their bound until none left can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import stage

NEIGHBOURS = 5
SCALE = 256
PIVOTS = 32
#: Queries that one pass over the vectors answers; they are sent to every task.
QUERY_BLOCK = 4096
#: Candidates that are scored between two looks at the stopping rule.
_STEP = 64


def scaled(vector: Column) -> Column:
    """Whole numbers ``floor(SCALE * x)``; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Mutually distant vectors, the first one farthest from the mean."""
    gap = ((vectors - vectors.mean(0)) ** 2).sum(1)
    chosen = []
    for _ in range(min(count, len(vectors))):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, query_table: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its ``k`` best of ``vectors`` (equal scores by smaller id), as ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    table = _distances(vectors, pivots).T.copy()
    norms = (vectors ** 2).sum(1)
    for query_id, query, distances in zip(query_ids.tolist(), queries, query_table):
        least = np.zeros(len(ids))
        for own, others in zip(distances, table):
            np.maximum(least, np.abs(others - own), out=least)
        # The slack covers rounding in the square roots; scores themselves are exact.
        bound = ((query @ query) + norms - least ** 2) / 2 * (1 + 1e-9) + 1
        bound[ids == query_id] = -np.inf
        found, scores, taken = np.zeros(0, np.int64), np.zeros(0), _STEP
        by_bound = np.argsort(-bound, kind="stable")
        at = 0
        while at < len(ids) and bound[by_bound[at]] > -np.inf and (
                len(found) < k or bound[by_bound[at]] >= scores[-1]):
            part = by_bound[at:at + taken]
            part = part[bound[part] > -np.inf]
            at += taken
            taken *= 2
            found = np.concatenate((found, part))
            scores = np.concatenate((scores, vectors[part] @ query))
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        yield query_id, ids[found], scores


def top_matches(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                k: int = NEIGHBOURS, pivots: int = PIVOTS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query among all other rows.

    Returns (query_id, rank, <id_col>, score), ranks from 1, ties to the smaller id.  All
    rows are candidates of every query of their length.  Vectors or ids that are null, and
    vectors with components that are null or not finite, take no part; repeated rows
    are candidates each, but asked once.  Queries go to the tasks in blocks of bounded size.
    """
    usable = stage(vectors.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("v"),
                                  is_query.alias("asked")).filter("id IS NOT NULL AND v IS NOT NULL"), "vectors")
    queries = usable.filter("asked").select(F.size("v").alias("length"), "id", "v")
    context, results = vectors.sparkSession.sparkContext, []

    def answer(length: int, ids: list[int], rows: list[list[int]]) -> DataFrame:
        block = np.array(rows, np.float64).reshape(len(rows), length)
        chosen = choose_pivots(block, pivots)
        shared = context.broadcast((np.array(ids), block, _distances(block, chosen), chosen))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, wanted, table, chosen = shared.value
            for batch in batches:
                own = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                found = list(best_in_block(query_ids, wanted, table, batch.column(0).to_numpy(),
                                           own.reshape(len(batch), length), chosen, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))],
                    names=["query_id", "id", "score"])

        return usable.filter(F.size("v") == length).select("id", "v").mapInArrow(
            search, "query_id long, id long, score long")

    length, ids, rows, previous = None, [], [], None
    for row in queries.orderBy("length", "id", "v").toLocalIterator():
        if row == previous:
            continue
        previous = row
        if ids and (row["length"] != length or len(ids) == query_block):
            results.append(answer(length, ids, rows))
            ids, rows = [], []
        length = row["length"]
        ids.append(row["id"])
        rows.append(row["v"])
    if ids:
        results.append(answer(length, ids, rows))
    found = vectors.sparkSession.createDataFrame([], "query_id long, id long, score long")
    for result in results:
        found = found.union(result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
