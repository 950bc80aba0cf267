"""Importance resampling of documents towards a target distribution.

Texts are bags of hashed features: all runs of one to three words, in a fixed number of buckets.  A
bucket's gain is the logarithm of its share in the target texts over that in the corpus; a document
weighs the sum of the gains of its features.  Adding seeded Gumbel noise and taking the
highest scores draws documents without replacement, in proportion to their weights.

Corpora repeat lines, so line breaks cut texts into segments.  The features of each distinct line are
hashed once and multiplied by its occurrences; runs of words across line breaks are added separately.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from riskloom.llm.tables import stage
from riskloom.llm.words import ALPHANUMERIC, STEP_BYTES, steps, with_text_columns
from riskloom.operators.ranking import row_index

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Percentage of the other documents that is drawn.
PERCENT = 5
SEED = 42

_LOWER = bytes(range(256)).lower()
#: Lower-cases A-Z and blanks all that is neither part of a word nor a line break.
_WORDS = bytes(c if ALPHANUMERIC[c] or c == 10 else 32 for c in _LOWER)


def line_features(words: list[bytes]) -> list[int]:
    """Hashes of all runs of one to three words."""
    spaced = [b" " + w for w in words[1:]]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced, ones))
    return ones + twos + list(map(crc32, spaced[1:], twos))


def crossing_features(lines: list[list[bytes]]) -> list[int]:
    """Hashes of the runs of two and three words that are not within one line."""
    found, before = [], []
    for words in lines:
        if words and before:
            two = crc32(b" " + words[0], crc32(before[-1]))
            found.append(two)
            if len(words) > 1:
                found.append(crc32(b" " + words[1], two))
            if len(before) > 1:
                found.append(crc32(b" ".join([*before, words[0]])))
        before = (before + words[-2:])[-2:]
    return found


def _lines(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split(b"\n")


def _sums(counts: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        lines, times = batch.column(0).cast(pa.large_binary()), batch.column(1).to_numpy()
        for begin, end in steps(lines):
            found = [line_features(line.as_py().translate(_WORDS).split()) for line in lines[begin:end]]
            hashes = np.fromiter((h for f in found for h in f), np.int64)
            # Whole numbers below 2**53 add up exactly.
            total += np.bincount(hashes % BUCKETS, np.repeat(times[begin:end], [len(f) for f in found]),
                                 BUCKETS).astype(np.int64)
    yield _sums(total)


def _count_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()):
            found = crossing_features([line.split() for line in _lines(text.as_py())])
            if found:
                total += np.bincount(np.array(found) % BUCKETS, minlength=BUCKETS)
    yield _sums(total)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features by bucket in all ``text`` values of a table, repeats counted; null has none."""
    texts = texts.select("text").where(F.col("text").isNotNull())
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    parts = lines.mapInArrow(_count_lines, "bucket long, n long").unionAll(
        texts.mapInArrow(_count_crossings, "bucket long, n long"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def _weigher(gains: np.ndarray) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    def weigh(texts: pa.Array) -> list[pa.Array]:
        seen: dict[bytes, int] = {}
        features, rows, words, weights = [], [], [], []
        for text in texts.cast(pa.large_binary()):
            lines = _lines(text.as_py())
            split = [line.split() for line in lines]
            for line, its in zip(lines, split):
                if line not in seen:
                    seen[line] = len(seen)
                    features.append(line_features(its))
            rows.append([seen[line] for line in lines])
            words.append(sum(map(len, split)))
            weights.append(int(gains[np.array(crossing_features(split), np.int64) % BUCKETS].sum()))
        sizes = np.cumsum([0, *map(len, features)])
        sums = np.zeros(sizes[-1] + 1, np.int64)
        np.cumsum(gains[np.fromiter((h for f in features for h in f), np.int64, sizes[-1]) % BUCKETS], out=sums[1:])
        by_line = sums[sizes[1:]] - sums[sizes[:-1]]
        weights = [w + int(by_line[r].sum()) for w, r in zip(weights, rows)]
        return [pa.array(words, pa.int64()), pa.array(weights, pa.int64())]
    return lambda: weigh


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank`` from 1.

    Both tables have a ``text``; null, empty and wordless texts weigh 0.  Ties go to the smaller
    id; repeated rows are documents of their own; a null id has noise of its own.  An empty
    table gives an empty one, and an empty target only prefers rare features.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    narrow = docs.select(F.col(id_col).alias("id"), "text")
    sized = with_text_columns(narrow, "text", [StructField("words", LongType()), StructField("weight", LongType())],
                              _weigher(gains), STEP_BYTES)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    words = F.col("words")
    scored = stage(sized.select(
        "id", "words", (words + F.greatest(words - 1, F.lit(0)) + F.greatest(words - 2, F.lit(0))).alias("n_features"),
        "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).alias("score")), "scores")
    able = scored.where(words >= least_words).withColumn("low", -F.col("score"))
    drawn = percent * able.count() // 100
    ranked = row_index(able, [], ["low", "id"], "before").withColumn(
        "rank", F.when(F.col("before") < drawn, F.col("before") + 1))
    rest = scored.where(words < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    return ranked.select(*columns).unionAll(rest.select(*columns))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts, and the weights of all others."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"),
                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))
