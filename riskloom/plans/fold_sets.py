"""Held-out fold sets: each fold's model inputs, written partitioned by fold.

Explanation and rescoring read one fold at a time; partitioning the table
by ``fold`` lets the scan skip every other fold's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.plans.features import model_inputs
from riskloom.session import work_dir
from riskloom.sources import company as C
from riskloom.sources import outputs as O


def held_out_inputs(spark: SparkSession, data_dir: str, model_run: str = "fin_lgbm",
                    inputs: list[str] = S.STATEMENT_INPUTS) -> DataFrame:
    """fold, record_id and the run's rounded inputs for every held-out training record."""
    oof = O.read_oof_scores(spark, data_dir).where(F.col("model_run") == model_run) \
        .select(S.ID, "fold")
    train = model_inputs(C.load_train(spark, data_dir), inputs)
    return oof.join(train.select(S.ID, *inputs), S.ID, "inner").select("fold", S.ID, *inputs)


def write_fold_sets(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").partitionBy("fold").parquet(path)
    return path


def read_fold_set(spark: SparkSession, path: str, fold: int | None = None) -> DataFrame:
    """All fold sets, or one fold; the fold filter prunes partitions at the scan."""
    df = spark.read.parquet(path)
    return df if fold is None else df.where(F.col("fold") == fold)


def fold_held_out_features(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the statements run's held-out inputs by fold and read them back (all folds)."""
    path = write_fold_sets(held_out_inputs(spark, data_dir), out_dir or work_dir(spark, "fold-sets"))
    df = read_fold_set(spark, path)
    return df.select("fold", S.ID, *S.STATEMENT_INPUTS)
