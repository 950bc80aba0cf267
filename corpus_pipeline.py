"""From raw documents to training shards, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
every stage's result and reads it back for the next, so that a lost executor never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import with_benchmark_hits
from riskloom.llm.language import fit_languages, with_languages
from riskloom.llm.mixing import mix, word_count
from riskloom.llm.sharding import assign_shards
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.tables import numbered, stage
from riskloom.llm.words import free_name


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every known language; fill missing languages."""
    name = free_name(docs, "detected")
    found = with_languages(docs, fit_languages(docs), name=name).filter(~F.col(f"{name}.rejected"))
    return found.withColumn("lang", F.coalesce("lang", f"{name}.lang")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    kept = near_duplicate_groups(rows, row).filter(F.col(row) == F.col("component_id")).select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    name = free_name(docs, "hits")
    marked = with_benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), name=name)
    return marked.filter(F.size(f"{name}.spans") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    rows = numbered(docs, row)
    sizes = stage(rows.select(F.col(row).alias("id"), "source", word_count(F.col("text")).alias("size")),
                  "document_sizes")
    taken = mix(sizes).filter("copies > 0").select(F.col("id").alias(row), F.col("copies").alias(copies))
    return (rows.join(taken, row)
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*docs.columns))


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    placed = assign_shards(rows.select(F.col(row).alias("id"), "source")).select(
        F.col("id").alias(row), "shard", "slot")
    return rows.join(placed, row).select(*docs.columns, "shard", "slot")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result has a shard and slot for each copy kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), "pipeline")
    return docs
