"""Language identification: held-out accuracy, rejection and odd texts."""

from __future__ import annotations

import random

import pytest

from riskloom.llm.language import fit_languages, with_languages

#: Made-up syllables; each language has its own.
SYLLABLES = {"aa": ["tha", "ing", "ou", "wer", "st"], "bb": ["éa", "qui", "tre", "oux", "le"], "cc": ["sch", "ung", "ö", "ver", "ich"]}


def sentence(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, rng.randint(2, 80)), lang) for lang in SYLLABLES for _ in range(60)]
    rows += [(None, "aa"), ("123 !", "bb"), ("untold", None)]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts(spark, model):
    rng = random.Random(2)
    rows = [(lang, sentence(rng, lang, 12), i) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = with_languages(spark.createDataFrame(rows, "lang string, text string, language_lang int"), model).collect()
    assert len(found) == 60 and all(r["language"]["lang"] == r["lang"] for r in found)
    assert all(0 <= r["language"]["score"] <= 1 and not r["language"]["rejected"] for r in found)


def test_odd_texts(spark, model):
    texts = [None, "", "12 + 3!", "это чужой язык", "ing", "tha ing " * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = {r["id"]: r["language"] for r in with_languages(spark.createDataFrame(rows, "id int, text string"), model).collect()}
    assert [found[i]["lang"] for i in range(3)] == ["und"] * 3
    assert [found[i]["rejected"] for i in range(6)] == [True] * 4 + [False] * 2
    assert found[3]["lang"] in SYLLABLES and found[5]["lang"] == "aa"


def test_noise_is_rejected_and_short_texts_are_not(spark, model):
    # Made-up noise: hexadecimal dumps and random letters.
    rng = random.Random(5)
    noise = ["".join(rng.choices("0123456789abcdef", k=rng.randint(100, 900))) for _ in range(20)]
    noise += [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60)) for _ in range(20)]
    texts = noise + [sentence(rng, lang, rng.randint(2, 5)) for lang in SYLLABLES for _ in range(20)]
    found = with_languages(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), model).collect()
    assert {r["id"] for r in found if r["language"]["rejected"]} == set(range(40))


def test_nothing_to_learn_from(spark, model):
    unlabelled = spark.createDataFrame([("some text", None), ("", "aa"), (None, "aa")], "text string, lang string")
    assert with_languages(unlabelled.limit(0), fit_languages(unlabelled.limit(0))).count() == 0
    assert with_languages(unlabelled.limit(0), model).count() == 0
    found = [r["language"] for r in with_languages(unlabelled, fit_languages(unlabelled)).collect()]
    assert [tuple(f) for f in found] == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]
