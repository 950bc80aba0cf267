"""Company record tables: typed reading, validation and distinct records.

Delivered tables may repeat a record as exact copies with the same id; all
modelling works on distinct records.  NaN is read as missing (SQL NULL), so
every later operator has one notion of "missing".
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import schema as S
from riskloom.functions.arith import null_if_nan


#: Bytes of files that one trigger of a stream takes; a fixed number of files would let the triggers grow with them.
TRIGGER_BYTES = 2**30


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A table as a stream source: a pattern, since Spark streams a plain path only if it is a folder."""
    return os.path.join(data_dir, f"{name}.{{parquet}}")


def validate_columns(df: DataFrame, expected: T.StructType, table: str) -> None:
    """Fail, naming the column, if a required column is absent or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in actual:
            raise ValueError(f"{table}: required column {field.name!r} is absent")
        if actual[field.name] != field.dataType:
            raise TypeError(f"{table}: column {field.name!r} has type "
                            f"{actual[field.name].simpleString()}, expected "
                            f"{field.dataType.simpleString()}")


def clean_company(df: DataFrame, with_label: bool, table: str = "company table",
                  check_label: bool = False) -> DataFrame:
    """Project onto the fixed schema, NaN to NULL, optionally asserting 0/1 labels lazily."""
    expected = S.company_schema(with_label)
    validate_columns(df, expected, table)
    cols = [F.col(S.ID)]
    for name in S.RAW_FEATURES:
        cols.append(F.col(name) if name == S.STAFF_RANGE else null_if_nan(F.col(name)).alias(name))
    if with_label:
        label = F.col(S.LABEL)
        if check_label:
            label = F.when(label.isin(0, 1), label).otherwise(
                F.raise_error(F.concat(F.lit(f"{table}: column {S.LABEL} holds a value "
                                             "other than 0 or 1: "),
                                       F.coalesce(label.cast("string"), F.lit("NULL")))))
            label = label.cast("int")
        cols.append(label.alias(S.LABEL))
    return df.select(*cols)


def read_company(spark: SparkSession, path: str, with_label: bool,
                 check_label: bool = False) -> DataFrame:
    """Read one delivered company table (Parquet or a folder of Parquet files)."""
    df = spark.read.parquet(path)
    return clean_company(df, with_label, os.path.basename(path.rstrip("/")), check_label)


def read_company_csv(spark: SparkSession, path: str, with_label: bool,
                     sep: str = ";") -> DataFrame:
    """Read delivered ``;``-separated CSV with a header under the fixed schema."""
    df = (spark.read.option("header", True).option("sep", sep)
          .option("positiveInf", "inf").option("negativeInf", "-inf")
          .option("nanValue", "nan")
          .schema(S.company_schema(with_label)).csv(path))
    return clean_company(df, with_label, os.path.basename(path.rstrip("/")))


def distinct_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per record id; repeated rows are identical copies, so any copy will do.

    Copies collapse map-side, before the shuffle.  Text columns join the key
    (they are equal in all copies), because Spark hashes text keys but
    sorts the rows when it has to carry a text value.
    """
    keys = keys or [S.ID]
    texts = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and f.name not in keys]
    return df.dropDuplicates([*keys, *texts])


def load_train(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Distinct training records with NaN read as missing.

    ``where`` is a row predicate that means the same on delivered and cleaned
    columns (NaN-aware, like the segment flags).  It is applied to the
    delivered rows, before cleaning and de-duplication: copies of a record
    are identical, so they pass or fail together, and the filter reaches the
    Parquet scan instead of following a shuffle.
    """
    return distinct_records(_read_where(spark, table_path(data_dir, "company_train"), True,
                                        where))


def load_test(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Distinct test records with NaN read as missing (``where`` as in :func:`load_train`)."""
    return distinct_records(_read_where(spark, table_path(data_dir, "company_test"), False,
                                        where))


def _read_where(spark: SparkSession, path: str, with_label: bool, where) -> DataFrame:
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return clean_company(df, with_label, os.path.basename(path.rstrip("/")))


def tag_dataset(train: DataFrame | None, test: DataFrame | None) -> DataFrame:
    """Stack train ('train', with label) and test ('test', label NULL) records."""
    parts = []
    if train is not None:
        parts.append(train.withColumn("dataset", F.lit("train")))
    if test is not None:
        t = test
        if S.LABEL not in t.columns:
            t = t.withColumn(S.LABEL, F.lit(None).cast("int"))
        parts.append(t.withColumn("dataset", F.lit("test")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_records(spark: SparkSession, data_dir: str, train: bool = True,
                 test: bool = True, where=None) -> DataFrame:
    """Distinct records of both tables with a ``dataset`` column."""
    return tag_dataset(load_train(spark, data_dir, where) if train else None,
                       load_test(spark, data_dir, where) if test else None)


def delivered_rows(spark: SparkSession, data_dir: str, train: bool = True,
                   test: bool = True) -> int:
    """Rows delivered in the company tables (an upper bound on distinct records).

    A Parquet row count comes from file footers, without reading the data.
    """
    total = 0
    for name, wanted in (("company_train", train), ("company_test", test)):
        if wanted:
            total += spark.read.parquet(table_path(data_dir, name)).count()
    return total


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (record_id, default_12m) pairs of the training table."""
    df = spark.read.parquet(table_path(data_dir, "company_train")).select(S.ID, S.LABEL)
    return df.dropDuplicates([S.ID])


def ingest(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Every delivered row of both tables, typed and validated, NaN read as missing.

    Repeated rows are kept.  Fails naming the column on an absent column, a
    wrong type or a training label outside 0/1.
    """
    train = read_company(spark, train_path, True, check_label=True)
    test = read_company(spark, test_path, False)
    out = tag_dataset(train, test)
    return out.select("dataset", S.ID, *S.RAW_FEATURES, S.LABEL)


def write_tables(df: DataFrame, out_dir: str, partition_by: str = "dataset") -> str:
    """Publish typed tables as Parquet, one folder per dataset value."""
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(out_dir)
    return out_dir
