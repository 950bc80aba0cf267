"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors of letter trigrams.  Each language is
summarised by several cluster centroids; the most similar centroid (by cosine) gives the
language, and a text that is too far from it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from riskloom.llm.tables import stage
from riskloom.llm.words import free_name, text_bytes, with_text_columns

#: Labelled texts per language that the classifier is fitted on, about.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS_PER_LANGUAGE = 4
#: A text is rejected if its similarity, for its length, is below this part of what all but one in a
#: hundred sampled texts of the language reach.
REJECT_BELOW = 0.65
#: Texts of fewer different trigrams are less similar to any centroid, by the root of their number.
FULL_TRIGRAMS = 400
UNDETERMINED = "und"
_BITS = 12
_SIZE = 1 << _BITS
_BYTES = np.arange(256)
#: Letters in lower case; every other ASCII character reads as a space.
_LETTERS = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32,
                    np.where(((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128), _BYTES, 32)).astype(np.uint32)
#: Trigram counts take _SIZE numbers per text, so a step holds few texts.
_STEP_TEXTS = 256


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed letter-trigram counts per text; words are padded with spaces."""
    data, at = text_bytes(texts)
    sizes = np.diff(at) + 2
    letters = np.full(int(sizes.sum()), 32, np.uint32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    letters[np.arange(len(data)) + 2 * np.repeat(np.arange(len(sizes)), np.diff(at)) + 1] = _LETTERS[data]
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    real = (owner[:-2] == owner[2:]) & (letters[1:-1] != 32)
    slot = (code[real] * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    return np.bincount(owner[:-2][real] * _SIZE + slot, minlength=len(sizes) * _SIZE).reshape(-1, _SIZE)


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _for_length(similar: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Similarities relative to what the number of different trigrams in each text allows."""
    return similar / np.sqrt(np.clip((vectors > 0).sum(1) / FULL_TRIGRAMS, 1e-6, 1))


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Spherical k-means from mutually distant starts: centroids, and a low similarity to them."""
    centroids = vectors.mean(0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack((centroids, vectors[np.argmin((vectors @ centroids.T).max(1))]))
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centroids))])
        sums = sums[np.abs(sums).sum(1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids, float(np.quantile(_for_length((vectors @ centroids.T).max(1), vectors), 0.01))


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    least: np.ndarray
    languages: list[str]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language, cosine similarity, and whether the text is too far from it.

        A model without languages knows none, and so rejects none.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), np.bool_)
        vectors = _unit(trigram_counts(texts), self.idf)
        similar = vectors @ self.centroids.T
        best = similar.argmax(1)
        score = similar[np.arange(len(best)), best]
        return ([self.languages[i] for i in best.tolist()], np.clip(score, 0, 1).astype(np.float64),
                _for_length(score, vectors) < REJECT_BELOW * self.least[best])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE,
                  centroids: int = CENTROIDS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a repeatable sample of about ``sample_per_language`` texts of each language.

    Rows without text, letters or language teach nothing; from a table without others comes a model
    for which every text is ``und``.  Clustering runs as one
    task per language over its bounded sample; the driver gets a few centroids each.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & has_letters(F.col("text")))
    counts = stage(rows.groupBy("lang").count(), "language_counts")
    share = (F.abs(F.xxhash64("text", "lang") % 1_000_000) + 0.5) / 1_000_000
    chosen = (rows.join(counts, "lang").filter(share * F.col("count") < sample_per_language)
              .select("lang", "text").distinct())

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), _STEP_TEXTS):
                part = batch.slice(begin, _STEP_TEXTS)
                made = np.minimum(trigram_counts(part.column(1)), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([v.tobytes() for v in made], pa.binary())], names=["lang", "counts"])

    sample = stage(chosen.mapInArrow(vectors, "lang string, counts binary"), "language_sample")

    def seen_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows_seen = np.zeros(_SIZE, np.int64), 0
        for batch in batches:
            for v in batch.column(0):
                seen += np.frombuffer(v.as_py(), np.uint16) > 0
                rows_seen += 1
        yield pa.RecordBatch.from_arrays([pa.array([rows_seen]), pa.array([seen.tolist()])], names=["n", "seen"])

    parts = sample.select("counts").mapInArrow(seen_in, "n long, seen array<long>").collect()
    total = sum(p["n"] for p in parts)
    if not total:
        return LanguageModel(np.ones(_SIZE, np.float32), np.zeros((0, _SIZE), np.float32), np.zeros(0), [])
    idf = (np.log((1 + total) / (1 + np.sum([p["seen"] for p in parts], axis=0))) + 1).astype(np.float32)

    def centres(frame: pd.DataFrame) -> pd.DataFrame:
        made, least = cluster(_unit(np.stack([np.frombuffer(v, np.uint16) for v in sorted(frame["counts"])]), idf),
                              centroids)
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in made],
                             "least": least})

    found = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centroid binary, least double")
                   .collect(), key=lambda r: (r["lang"], bytes(r["centroid"])))
    return LanguageModel(idf, np.stack([np.frombuffer(r["centroid"], np.float32) for r in found]),
                         np.array([r["least"] for r in found]), [r["lang"] for r in found])


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                   name: str = "language") -> DataFrame:
    """Append a struct: ``lang``, ``score`` (0 to 1) and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.  If the model knows no
    language, all other texts are ``und`` too, but not rejected.
    Rows and columns all stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    fields = [StructField(free_name(docs, f"{name}_{kind}"), of) for kind, of in
              (("lang", StringType()), ("score", DoubleType()), ("far", BooleanType()))]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def predict(texts: pa.Array) -> list[pa.Array]:
            made = [shared.value.predict(texts.slice(i, _STEP_TEXTS)) for i in range(0, len(texts), _STEP_TEXTS)]
            return [pa.array([x for m in made for x in m[0]], pa.string()),
                    *[pa.array(np.concatenate([m[i] for m in made])) for i in (1, 2)]]
        return predict

    lang, score, far = (F.col(f.name) for f in fields)
    known = has_letters(F.col(text_col))
    return with_text_columns(docs, text_col, fields, make).select(*columns, F.struct(
        F.when(known, lang).otherwise(UNDETERMINED).alias("lang"),
        F.when(known, score).otherwise(0.0).alias("score"), (~known | far).alias("rejected")).alias(name))


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled three quarters of them.

    A quarter, chosen by checksum of the id, is held out for measuring accuracy.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.filter(~held_out))
    return with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected"))
