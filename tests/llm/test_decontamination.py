"""The FM-index against counting, and benchmark hits against comparing every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from riskloom.llm.decontamination import FMIndex, with_benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        for k in range(max(1, len(parts) - width + 1) if parts else 0):
            window = parts[k:k + width]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), hit, sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = np.concatenate(([0], rng.integers(1, 4, 300), [0], rng.integers(1, 4, 200), [0, 0], np.full(50, 2)))
    index = FMIndex(symbols, 3)
    phrases = np.array([[-1, 1, 2], [3, 3, 3], [-1, -1, 2], [2, 2, 2], [1, 3, 1]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        phrase = phrase[phrase >= 0]
        want = [i for i in range(len(symbols)) if list(symbols[i:i + len(phrase)]) == list(phrase)]
        assert sorted(index.locate(np.arange(low, high))) == want


@pytest.fixture(scope="module")
def case():
    rng = random.Random(4)
    vocabulary = ["Alpha", "beta", "gamma2", "été", "the", "x"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([12, 25, 10, 3, 1, 10])]
    items += [(None, "one two three four five six seven eight nine ten"), (7, None), (8, "..."), (9, items[0][1]), (10, items[0][1])]
    texts = [None, "", "--", "gamma2"] + [", ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(25)]
    texts += [f"foreign {t} word {t}" for _, t in items if t] + ["x " * 20_000]
    return texts, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_hits_match_every_window(spark, case, block_bytes):
    texts, items = case
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = with_benchmark_hits(docs, benchmark, block_bytes=block_bytes)
    assert marked.columns == ["doc_id", "text", "spans", "benchmark_hits"]
    for row in marked.collect():
        count, hit, found = expected(texts[row["doc_id"]], items)
        got = row["benchmark_hits"]
        covered = [i for s in got["spans"] for i in range(s["begin"], s["end"])]
        assert (got["n_words"], covered, got["items"]) == (count, sorted(hit), found)


def test_empty_benchmark_and_no_documents(spark, case):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    hits = with_benchmark_hits(docs, nothing).first()["benchmark_hits"]
    assert (hits["n_words"], hits["spans"], hits["items"]) == (2, [], [])
    assert with_benchmark_hits(docs.limit(0), spark.createDataFrame(case[1], "item_id long, text string")).count() == 0
