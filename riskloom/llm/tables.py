"""Row numbers and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stage


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Stage a table with a unique row number in the new column ``name``.

    Rows without a usable key of their own can then be joined with what was computed
    for them, however often they repeat.
    """
    return stage(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph of ``a``-``b`` links, as (node, root).

    Each round sends every node to the neighbour (or itself) of the lowest
    hash under that round's seed and contracts the graph, which about halves
    it whatever its shape; the maps are then applied in reverse.  Only joins and
    partial aggregates are used, so a node with very many links is no hot spot.
    ``root`` is the same for all nodes of a component, and one of them.
    """
    maps, edges, seed = [], stage(links.select("a", "b").filter("a != b").distinct(), "links"), 0
    while not edges.isEmpty():
        order = F.xxhash64(F.col("b"), F.lit(seed))
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(order.alias("h"), F.col("b"))).alias("m"))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(seed)).alias("h"), F.col("a").alias("b"))
        step = stage(nearest.select(F.col("a").alias("node"),
                                    F.least(F.col("m"), own)["b"].alias("root")), "contraction")
        maps.append(step)
        edges = stage(
            edges.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
            .filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "links")
        seed += 1
    if not maps:
        return edges.toDF("node", "root")
    found = maps.pop()
    while maps:
        later = found.toDF("root", "later")
        found = (maps.pop().join(later, "root", "left")
                 .select("node", F.coalesce("later", "root").alias("root")))
    return found
