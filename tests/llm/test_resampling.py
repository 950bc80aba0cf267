"""Importance resampling against a plain version that hashes every feature of every text."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from riskloom.llm.resampling import resample

# Made-up texts with repeated lines, odd separators, empty lines and letters beyond ASCII.
TEXTS = ["One two\nthree FOUR five\n\nsix", "one two\none two\none two", "É7 b-c\n\n\nd", "", None, "\n \n",
         "single", "a\nb\nc\nd", "tail\n", "x y z\x00w\x7fv " * 9, "One two\nthree FOUR five\n\nsix"]
TARGET = ["one two three", "four\nfive", None]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def _plain(docs, target, percent, least):
    s, t = (Counter(b for text in texts for b in _features(text)[0]) for texts in ([d[1] for d in docs], target))
    rows = []
    for doc_id, text in docs:
        buckets, words = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                     for b in buckets)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(buckets), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = rank + 1
    return sorted(tuple(r[:5]) for r in rows)


def test_resampling_matches_the_plain_version(spark):
    docs = [(i, TEXTS[i % len(TEXTS)]) for i in range(40)]
    frame = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string").repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = sorted(map(tuple, resample(frame, target, percent=40, least_words=3).collect()))
    assert found == _plain(docs, TARGET, 40, 3) and any(r[4] for r in found)


def test_empty_tables_and_repeated_rows(spark):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    docs = spark.createDataFrame([(1, "one two three four"), (1, "one two three four"), (None, "a b c d")],
                                 "doc_id long, text string")
    assert resample(docs.limit(0), target).count() == 0
    found = resample(docs, target.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
