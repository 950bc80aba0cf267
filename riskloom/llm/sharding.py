"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked.  Ordered by
fractional rank, the sources interleave in proportion everywhere, so that shards cut
from this order all have the mixture of the whole, and row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import stage
from riskloom.operators.ranking import row_index

SHARDS = 24
SEED = 17


def assign_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to (id, source, ...).

    Ranks come from range partitions, never from one task, whatever a source's
    size.  Null sources form a source; repeated rows take slots of their own; an
    empty table gives an empty one; equal input gives equal shards.
    """
    keyed = rows.withColumn("__order", F.xxhash64("id", F.lit(seed)))
    ranked = stage(row_index(keyed, ["source"], ["__order", "id"], "__rank"), "source_ranks")
    counts = (ranked.groupBy("source").agg(F.count("*").alias("__rows"))
              .withColumnRenamed("source", "__source"))
    part = (F.col("__rank") + 0.5) / F.col("__rows")
    placed = ranked.join(counts, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__part", part)
    total = ranked.count()
    at = F.col("__at")
    return (row_index(placed, [], ["__part", "__order", "source", "id"], "__at")
            .withColumn("shard", F.expr(f"(__at * {shards}) div {max(total, 1)}").cast("int"))
            .withColumn("slot", at - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .select(*rows.columns, "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold equal numbers of rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("id"), "source", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
