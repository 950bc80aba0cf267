"""Grouping of spelling variants: every word with the frequent word it is one letter away from.

Words one inserted, deleted or replaced letter apart have letter multisets that differ in at most two
letters.  Letters, numbered by repetition, are dimensions of a binary vector, and these are
dealt into parts; vectors that differ in two places at most agree in all but two parts.  Each word therefore
gets one signature for every choice of the parts that are kept.  An equi-join on
signatures finds all near words, and the edit distance decides.

Anagrams share a multiset.  Words one edit apart also share their first or last half, so the half
belongs to the signature and keeps groups small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import stage
from riskloom.llm.words import steps

#: Parts of the letter vectors; two of them are left out of a signature.
PARTS = 5
#: Code points and occurrences that a word needs.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form occurs at least this many times as often as its variant.
FORM_RATIO = 5
#: Bytes of text that are counted together before they are shuffled.
COUNT_BYTES = 8 << 20

#: ASCII letters and U+00C0 to U+00FF, as UTF-8.
_RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the letter runs in every ``text``, with A-Z in lower case; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            for begin, end in steps(texts, COUNT_BYTES):
                found: Counter[bytes] = Counter()
                for text in texts[begin:end]:
                    found.update(_RUN.findall((text.as_py() or b"").lower()))
                kept = {w.decode(): n for w, n in found.items() if len(w) >= least_letters}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def signatures(word: str, parts: int = PARTS) -> set[int]:
    """Hashes of which at least one is the same for any two words that are one edit apart."""
    dealt: list[list[str]] = [[] for _ in range(parts)]
    for letter, times in sorted(Counter(word).items()):
        for number in range(times):
            dealt[(ord(letter) * 7 + number * 3) % parts].append(letter)
    kept = ["/".join("".join(dealt[p]) for p in chosen) + f"/{chosen}" for chosen in combinations(range(parts), parts - 2)]
    # A neighbour may be a letter shorter, and then its halves are what the two share.
    halves = {len(word) // 2, (len(word) - 1) // 2}
    sides = [side for h in halves for side in (f"<{word[:h]}", f">{word[len(word) - h:]}")]
    return {xxhash.xxh64_intdigest(f"{side}/{k}") - 2**63 for side in sides for k in kept}


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all words exactly one inserted, deleted or replaced code point apart, both ways."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(0).to_pylist()
            found = [signatures(w) for w in listed]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for f in found for s in f], pa.int64()),
                 pa.array(np.repeat(np.array(listed, object), [len(f) for f in found]), pa.string())],
                names=["signature", "word"])

    signed = stage(words.select("word").mapInArrow(sign, "signature long, word string"), "signatures")
    pairs = signed.join(signed.withColumnRenamed("word", "near"), "signature").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "near").distinct()
    return pairs.unionAll(pairs.select("near", "word"))


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Add to (word, n) the word's ``form``, ``root``, ``n_near`` and ``form_n``.

    The form is the most frequent near word (the first by code points on ties), if it occurs ``ratio``
    times as often; the root is the last of the forms' forms, or the word itself.  Words are distinct;
    an empty table gives an empty one.
    """
    words = stage(words.select("word", "n"), "words")
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
    fits = -F.col("best.fewer") >= ratio * F.col("n")
    forms = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.fewer")).alias("form_n")), "forms")
    # Each pass doubles the steps taken; counts grow at every step, so there are few.
    last = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = last.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(last.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        last = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
