"""Spelling variants against plain versions of counting, near words and roots."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskloom.llm.spelling import near_words, signatures, spelling_forms, word_counts


def _near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def _words():
    # Made-up words of few letters, so that many are near each other or anagrams.
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randrange(6, 10))) for _ in range(150)}
    for word in list(words)[:80]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:] + "x" * (len(word) < 7), word[:at] + "é" + word[at:]}
    return sorted(words)


def test_near_words_share_a_signature_and_are_all_found(spark):
    words = _words()
    wanted = {(a, b) for a in words for b in words if _near(a, b)}
    assert len(wanted) > 100 and all(signatures(a) & signatures(b) for a, b in wanted)
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_forms_and_roots(spark):
    words = {w: 5 ** random.Random(w).randrange(1, 6) for w in _words()}
    forms = {}
    for word, n in words.items():
        near = sorted((-m, w) for w, m in words.items() if _near(word, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        forms[word] = (form, len(near))
    found = spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(found) == len(words)
    for row in found:
        root = row.word
        while forms[root][0]:
            root = forms[root][0]
        assert (row.form, row.n_near, row.root, row.n) == (*forms[row.word], root, words[row.word])
        assert row.form_n == (words[row.form] if row.form else None)
    assert any(r.form and r.root != r.form for r in found)


def test_counts_of_letter_runs(spark):
    texts = ["Première PREMIÈRE x×÷y_première", None, "", "thousand " * 3000, "thousand-thousands2thousand\nletter"] * 4
    wanted = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in word_counts(docs).collect()}
    assert found == {w: n for w, n in wanted.items() if len(w) >= 6 and n >= 5} and len(found) == 2
    assert spelling_forms(word_counts(docs.limit(0))).count() == 0
