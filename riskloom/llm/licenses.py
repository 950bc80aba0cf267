"""License wording in texts, matched by templates.

A template is license wording with two kinds of markup: ``[[...]]`` may be left out, and ``{a-b}`` stands
for any ``a`` to ``b`` words, such as a name.  All templates are compiled into one automaton over
words.  A match needs the mandatory wording word by word; case and punctuation don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from riskloom.llm.words import ALPHANUMERIC, free_name, with_text_columns

#: Short phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_AS_IS = """THIS SOFTWARE IS PROVIDED [[BY {1-12}]] "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
#: License texts and the notices that licenses ask for, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd-2-clause": f"{_BSD} {_AS_IS}",
    "bsd-3-clause": f"""{_BSD} [[3.]] Neither the name of {{1-12}} nor the names of [[its]] {{0-4}} contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.
        {_AS_IS}""",
    "cc-by-4.0": "licensed under [[a]] [[the]] [[Creative Commons]] [[CC BY]] [[Attribution]] 4.0 [[International]]",
    "cc-by-nc-4.0": "licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under CC BY-SA 4.0",
    "gpl-2.0": "licensed under the [[terms of the]] GNU General Public License[[,]] version 2",
    "gpl-3.0": "licensed under the [[terms of the]] GNU General Public License[[,]] version 3",
    "gpl-notice": """This program is free software[[;]] you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
        included in all copies or substantial portions of the Software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

_WORDS = bytes(c if ALPHANUMERIC[c] else 32 for c in bytes(range(256)).lower())
_MARKUP = re.compile(r"(\[\[|\]\]|\{\d+-\d+\})")
#: Matches of one text: label, whether a phrase or a template matched, and the words covered.
MATCHES = "array<struct<label:string,phrase:boolean,start:long,end:long>>"


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words: ASCII letters and digits, and all characters beyond ASCII."""
    return text.translate(_WORDS).split()


@dataclass
class Automaton:
    """Template steps by place, and the sets of places reached so far, numbered as they turn up."""

    word: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    any_word: dict[int, int] = field(default_factory=dict)
    skip: dict[int, list[int]] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)
    known: set[bytes] = field(default_factory=set)

    def __post_init__(self):
        self.starts: list[int] = []

    def _place(self) -> int:
        self.word.append({})
        return len(self.word) - 1

    def add(self, template: str, number: int) -> None:
        """Compile a template; reaching its end reports ``number``."""
        at = self._place()
        self.starts.append(at)
        opened = []
        for piece in _MARKUP.split(template):
            if piece == "[[":
                opened.append(at)
            elif piece == "]]":
                if not opened:
                    raise ValueError(f"']]' without '[[' in template {template!r}")
                after = self._place()
                for before in (at, opened.pop()):
                    self.skip.setdefault(before, []).append(after)
                at = after
            elif piece.startswith("{"):
                least, most = map(int, piece[1:-1].split("-"))
                after = self._place() if most else at
                for count in range(most + 1):
                    if count >= least and at != after:
                        self.skip.setdefault(at, []).append(after)
                    if count < most:
                        self.any_word[at] = at = self._place()
                at = after
            else:
                for word in split_words(piece.encode()):
                    self.known.add(word)
                    self.word[at][word] = at = self._place()
        if opened:
            raise ValueError(f"'[[' without ']]' in template {template!r}")
        self.ends[at] = number

    def compile(self) -> Automaton:
        self.states: list[frozenset[int]] = []
        self.numbers: dict[frozenset[int], int] = {}
        self.steps: list[dict[bytes | None, int]] = []
        self.found: list[list[int]] = []
        self._state(self.starts)
        if self.found[0] or any(place in self.any_word for place in self.states[0]):
            raise ValueError("a template must begin with a word of its own")
        self.first = {word for place in self.states[0] for word in self.word[place]}
        return self

    def _state(self, places: list[int]) -> int:
        """The number of the state with these places and all that follow without a word; -1 for none."""
        reached, waiting = set(), list(places)
        while waiting:
            place = waiting.pop()
            if place not in reached:
                reached.add(place)
                waiting += self.skip.get(place, [])
        if not reached:
            return -1
        state = frozenset(reached)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.found.append(sorted(self.ends[p] for p in state if p in self.ends))
        return self.numbers[state]

    def _next(self, state: int, word: bytes | None) -> int:
        places = self.states[state]
        after = [self.any_word[p] for p in places if p in self.any_word]
        after += [self.word[p][word] for p in places if word in self.word[p]]
        self.steps[state][word] = out = self._state(after)
        return out

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(template, first word, end) of every place where a template matches, the longest way."""
        first, known, steps, found = self.first, self.known, self.steps, self.found
        for start in [i for i, word in enumerate(words) if word in first]:
            state, at, ends = 0, start, {}
            while at < len(words):
                word = words[at] if words[at] in known else None
                state = steps[state][word] if word in steps[state] else self._next(state, word)
                if state < 0:
                    break
                at += 1
                for number in found[state]:
                    ends[number] = at
            for number, end in ends.items():
                yield number, start, end


def with_licenses(docs: DataFrame, text_col: str = "text", name: str = "licenses",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Append ``name``: a struct of ``words`` (in the text), ``covered`` (by any match) and ``matches``.

    Matches are ordered by their first word.  Null, empty and wordless texts have none.  All
    rows and columns stay; ``name`` must be free.
    """
    listed = [(label, True, text) for text, label in phrases.items()]
    listed += [(label, False, text) for label, text in templates.items()]
    kind = f"struct<words:long,covered:long,matches:{MATCHES}>"
    arrow = pa.struct([("words", pa.int64()), ("covered", pa.int64()), ("matches", pa.list_(pa.struct(
        [("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])))])

    def make():
        automaton = Automaton()
        for number, (_, _, text) in enumerate(listed):
            automaton.add(text, number)
        automaton.compile()

        def scan(text: bytes) -> dict:
            words = split_words(text)
            spans, covered, reached = [], 0, 0
            for number, start, end in automaton.matches(words):
                covered += max(0, end - max(start, reached))
                reached = max(reached, end)
                spans.append({"label": listed[number][0], "phrase": listed[number][1], "start": start, "end": end})
            return {"words": len(words), "covered": covered, "matches": spans}

        return lambda texts: [pa.array([scan(t.as_py() or b"") for t in texts.cast(pa.large_binary())], arrow)]

    if name != free_name(docs, name):
        raise ValueError(f"the table already has a column {name!r}")
    return with_text_columns(docs, text_col, [StructField(name, DataType.fromDDL(kind))], make)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document; the score is the share of its words that is license wording."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = F.col("licenses.matches")
    named = F.filter(found, lambda m: m["phrase"])
    starts = F.transform(named, lambda m: m["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return with_licenses(docs).select(
        "doc_id", F.col("licenses.words").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.try_divide("licenses.covered", "licenses.words"), F.lit(0.0)).alias("score"))
