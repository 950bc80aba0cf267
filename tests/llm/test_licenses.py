"""License templates: markup, places of phrases against a plain search, whole license texts, odd rows."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm.licenses import PHRASES, TEMPLATES, Automaton, split_words, with_licenses


def _matches(template, text):
    automaton = Automaton()
    automaton.add(template, 0)
    return [(start, end) for _, start, end in automaton.compile().matches(split_words(text.encode()))]


def test_markup_decides_what_may_differ():
    template = "granted to {1-3} free [[of any charge]] for use"
    for text in ("Granted to you, free for use", "granted to A B C free of any charge for use!"):
        assert _matches(template, text) == [(0, len(split_words(text.encode())))]
    for text in ("granted to free for use", "granted to a b c d free for use", "granted to you free of charge for use",
                 "granted to you free for"):
        assert _matches(template, text) == []
    assert _matches("a [[b [[c]] d]] e", "a e a b d e a b c d e a b e") == [(0, 2), (2, 6), (6, 11)]
    for wrong in ("a [[b", "a ]] b", "{1-2} a", "[[a]]"):
        with pytest.raises(ValueError):
            _matches(wrong, "")


def test_phrases_are_found_wherever_they_stand(spark):
    # Made-up texts of license words in random order, so that phrases overlap and repeat.
    rng = random.Random(3)
    words = ["GNU", "general", "public", "License", "apache", "cc", "by", "MIT", "other", "é"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(400))) for _ in range(30)]
    texts += ["", None, "..", "CC-BY", "cc by", "mit licenses", "x" * 100_000, "mit license " * 20_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    for row in with_licenses(docs).collect():
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        wanted = [(i, label) for i in range(len(split)) for phrase, label in PHRASES.items()
                  if split[i:i + len(phrase.split())] == phrase.split()]
        assert [(m.start, m.label) for m in row.licenses.matches if m.phrase] == wanted
        assert row.licenses.words == len(split) >= row.licenses.covered and row.label == "kept"
    with pytest.raises(ValueError, match="already"):
        with_licenses(docs, name="Label")


def test_each_template_accepts_its_own_text(spark):
    plain = {label: re.sub(r"\{\d+-\d+\}", "Example", re.sub(r"\[\[|\]\]", "", text)) for label, text in TEMPLATES.items()}
    docs = spark.createDataFrame(list(plain.items()), "label string, text string")
    for row in with_licenses(docs).collect():
        assert row.label in {m.label for m in row.licenses.matches if not m.phrase}
    changed = spark.createDataFrame([(plain["isc"].replace("fee", "charge"),)], "text string")
    assert with_licenses(changed).first().licenses.matches == []
