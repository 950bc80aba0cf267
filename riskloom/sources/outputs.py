"""Stored run outputs: held-out scores, test scores, attributions, submissions,
the model catalogue and tree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.sources.company import table_path


def read_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores: one row per run and record, per-seed probabilities."""
    return spark.read.parquet(table_path(data_dir, "oof_scores")).select(
        "model_run", S.ID, "fold", "seed_probs", "weight")


def read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "test_scores")).select(
        "model_run", S.ID, "model_probs", "scored_at")


def latest_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scoring of each (run, record); repeated identical rows collapse.

    A hash aggregate with ``max_by``: partial aggregation collapses repeats
    before the shuffle.
    """
    ts = read_test_scores(spark, data_dir)
    return (ts.groupBy("model_run", S.ID)
            .agg(F.max_by(F.col("model_probs"), F.col("scored_at")).alias("model_probs"),
                 F.max("scored_at").alias("scored_at")))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model catalogue: one row per saved model."""
    return spark.read.parquet(table_path(data_dir, "model_manifest"))


def run_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision cutoff per run (equal for all models of a run); one row per run."""
    return read_manifest(spark, data_dir).groupBy("model_run").agg(
        F.max("cutoff").alias("cutoff"))


def read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "tree_nodes"))


def read_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "attributions"))


def read_submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "submission_files")).select(
        "file_name", "id", "predict")


def read_submissions(spark: SparkSession, paths: list[str], sep: str = ";") -> DataFrame:
    """Read delivered ``id;predict`` files with a header."""
    return (spark.read.option("header", True).option("sep", sep)
            .schema("id long, predict int").csv(paths))


def merge_submissions(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL of submissions, ascending by id (range-partitioned sort); repeats stay."""
    merged = parts[0].select("id", "predict")
    for p in parts[1:]:
        merged = merged.unionByName(p.select("id", "predict"))
    return merged.orderBy("id")


def write_submission(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write ``id;predict`` CSV with a header.

    A sorted frame is written as ordered part files; read in name order they
    form one file in ascending id, without funnelling the data through one task.
    """
    df.select("id", "predict").write.mode("errorifexists").option("header", True) \
        .option("sep", sep).csv(path)
    return path
