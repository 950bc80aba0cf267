"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Among all document rates that take the wanted number of words from each
source, the chosen ones stay closest (in relative entropy) to one copy of
each document.  They have the form ``min(cap, exp(tilt * size))`` with one tilt
per source, the root of the convex dual's gradient.  Newton steps find all tilts
at once from a histogram of sizes; the rates are then rounded into copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import stage

#: Most copies of a document in the mix.
MOST_COPIES = 3
#: Relative weights of the sources, in order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
#: Rows that are rounded together, so that their errors cancel.
CHUNK_ROWS = 256
#: The words that the rates take differ from a target by this part of it at most.
TOLERANCE = 1e-6
_ROUNDS = 100
#: Sums of fractions depend on their order a little; rates rounded to this do not.
_RATE_DIGITS = 9
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A join key that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def weighted_targets(totals: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                     most: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: all words shared by weight, none above ``most`` times its source.

    ``totals`` has one row per source (``source``, ``source_size``).  Sources take the weights in
    turn, by code point, null last.  What a source cannot take goes to the others by
    weight until none is above its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    ranked = totals.withColumn("weight", weight)
    # In order of limit per weight, the sources at their limit come first.  The level that would
    # share what is left rises up to the first source below its limit, and falls from there.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(all_rows) * F.col("weight")))
            .drop("weight", "level"))


def entropy_tilts(histogram: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Solve for each source's tilt; returns ``targets`` with ``tilt`` added.

    ``histogram`` has (key, size, documents) and ``targets`` has (key, target, source_size).  A
    Newton step on the logarithm of the words taken is kept if it stays between
    the bounds known so far; otherwise the interval is cut.
    """
    cap = math.log(most)
    state = targets.withColumns({
        "low": F.when(F.col("target") < F.col("source_size"), -50.0).otherwise(0.0),
        "high": F.when(F.col("target") < F.col("source_size"), 0.0).otherwise(cap),
        "tilt": F.when(F.col("target") >= most * F.col("source_size"), cap).otherwise(0.0)})
    for _ in range(_ROUNDS):
        size = F.col("size")
        exponent = F.col("tilt") * size
        taken = F.col("documents") * size * F.exp(F.least(exponent, F.lit(cap)))
        sums = (histogram.join(state.select("key", "tilt"), "key").groupBy("key")
                .agg(F.sum(taken).alias("taken"), F.sum(F.when(exponent < cap, taken * size)).alias("slope")))
        state = stage(state.join(sums, "key", "left"), "tilts")
        off = F.abs(F.coalesce("taken", F.lit(0.0)) - F.col("target")) > TOLERANCE * F.col("target")
        if state.filter(off).isEmpty():
            return state.drop("low", "high", "taken", "slope")
        over = F.col("taken") > F.col("target")
        state = state.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("tilt")),
                                   "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        newton = F.col("tilt") + F.ln(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
        # Tilts span many orders of magnitude, so an interval is cut at the geometric mean.
        least, largest = F.least(F.abs("low"), F.abs("high")), F.greatest(F.abs("low"), F.abs("high"))
        cut = F.signum(F.col("low") + F.col("high")) * F.sqrt(F.greatest(least, largest * 1e-3) * largest)
        state = state.withColumn("tilt", F.when(off, F.when(
            (newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(cut))
            .otherwise(F.col("tilt"))).drop("taken", "slope")
    raise ArithmeticError("the tilts did not converge")


def _round_chunk(rows: Column) -> Column:
    """Copies of each row of a chunk, largest first, the rounding error carried to the next."""
    def step(done: Column, row: Column) -> Column:
        wanted = row["rate"] * row["size"] + done["carry"]
        copies = F.when(row["size"] > 0, F.least(F.ceil(row["rate"]), F.greatest(
            F.floor(row["rate"]), F.round(wanted / F.greatest(row["size"], F.lit(1))).cast("long")))).otherwise(1)
        return F.struct(F.when(row["size"] > 0, wanted - copies * row["size"]).otherwise(done["carry"]).alias("carry"),
                        F.concat(done["copies"], F.array(copies.cast("int"))).alias("copies"))
    return F.aggregate(rows, F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("copies")),
                       step, lambda done: done["copies"])


def mix(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Copies of each document in the mix.

    ``sizes`` has (id, source, size).  Added are ``source_size`` and ``target`` of the row's source,
    the ``rate`` before rounding, and ``copies``.  Documents of size 0 get one copy.
    Null sources form a source; repeated rows count each; an empty table gives an
    empty one; equal input gives equal copies.
    """
    sizes = sizes.select("id", "source", "size", _key(F.col("source")).alias("key"))
    histogram = stage(sizes.groupBy("key", "source", "size").agg(F.count("*").alias("documents")), "sizes")
    totals = histogram.groupBy("key", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("rows"))
    tilts = entropy_tilts(histogram, stage(weighted_targets(totals, weights, most), "targets"), most).drop("source")
    rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(most))))
    order = F.xxhash64("id", "size")
    chunks = (sizes.join(tilts, "key").withColumn("rate", F.round(F.least(rate, F.lit(float(most))), _RATE_DIGITS))
              .withColumn("chunk", F.pmod(order, F.ceil(F.col("rows") / CHUNK_ROWS)))
              .groupBy("key", "chunk", "source", "source_size", "target")
              .agg(F.array_sort(F.collect_list(F.struct(
                  (-F.col("size")).alias("smaller"), order.alias("order"), "id", "size", "rate"))).alias("rows")))
    return (chunks.select("source", "source_size", "target",
                          F.explode(F.arrays_zip("rows", _round_chunk(F.col("rows")).alias("copies"))).alias("row"))
            .select(F.col("row.rows.id").alias("id"), "source", F.col("row.rows.size").alias("size"),
                    "source_size", "target", F.col("row.rows.rate").alias("rate"),
                    F.col("row.copies").alias("copies")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stage(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")),
                  "document_sizes")
    return mix(sizes).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                             (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")
