"""Benchmark decontamination with an FM-index per shard of the training documents.

Each task indexes its documents piece by piece: suffix array, Burrows-Wheeler
transform and wavelet matrix over word symbols.  All benchmark windows are searched
backwards at once, occurrences are located by sampled suffix positions, and
overlapping ones merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType)

from riskloom.llm.suffixes import suffix_array
from riskloom.llm.words import ALPHANUMERIC, free_name, split_words, with_text_columns

WINDOW_WORDS = 10
#: Text bytes of benchmark items that one pass over the documents searches for.
BLOCK_BYTES = 16 << 20
#: Text bytes of documents that are indexed together; every index is searched for all phrases.
INDEX_BYTES = 2 << 20
#: Every so many positions the index keeps a suffix position.
SAMPLE_EVERY = 8


class WaveletMatrix:
    """Rank queries over a sequence of small integers, one bit level at a time."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = []
        for shift in range(levels - 1, -1, -1):
            bits = (values >> shift) & 1
            ones = np.zeros(len(values) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            self.levels.append((shift, ones, len(values) - int(ones[-1])))
            values = np.concatenate((values[bits == 0], values[bits == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position ``end``."""
        begin = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin


class FMIndex:
    """Full-text index over symbols from 1 up; 0 separates stretches of text."""

    def __init__(self, symbols: np.ndarray, largest: int):
        n, breaks = len(symbols), symbols == 0
        count = int(breaks.sum())
        distinct = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + count - 1)
        order = suffix_array(distinct, count)
        self.last = symbols[order - 1]  # the symbol before each suffix; text is read as a ring
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        self.matrix = WaveletMatrix(self.last, max(1, int(largest).bit_length()))
        # A stretch begins after each break: sampling it keeps the walk inside the stretch.
        kept = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.position = np.cumsum(kept) - 1, order[kept]
        self.kept, self.size = kept, n

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases, given as rows that are padded with -1 on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((phrases[:, column] >= 0) & (low < high))
            symbol = phrases[live, column]
            low[live] = self.first[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.matrix.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the next sampled one."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        todo = np.flatnonzero(~self.kept[rows])
        while len(todo):
            symbol = self.last[rows[todo]]
            rows[todo] = self.first[symbol] + self.matrix.rank(symbol, rows[todo])
            walked[todo] += 1
            todo = todo[~self.kept[rows[todo]]]
        return self.position[self.sampled[rows]] + walked


@dataclass
class Phrases:
    """Distinct windows of one block of benchmark items."""

    vocabulary: np.ndarray  # sorted word hashes; symbol = position + 1
    windows: np.ndarray  # one row of symbols each, padded with -1 on the left
    lengths: np.ndarray
    item_from: np.ndarray  # the items of window i are items[item_from[i]:item_from[i + 1]]
    items: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None], width: int) -> Phrases:
        words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        symbols, per_item = symbols + 1, words.per_text()
        rows, owners, at = [], [], 0
        for item, size in enumerate(per_item.tolist()):
            own = symbols[at:at + size]
            at += size
            if size >= width:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, width))
            elif size:
                rows.append(np.concatenate((np.full(width - size, -1), own))[None])
            owners.append(np.full(max(size - width + 1, min(size, 1)), item))
        if not rows:
            return cls(vocabulary, np.zeros((0, width), np.int64), *[np.zeros(0, np.int64)] * 3, names)
        windows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack((which.ravel(), np.concatenate(owners)), 1), axis=0)
        return cls(vocabulary, windows, (windows >= 0).sum(1),
                   np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)), pairs[:, 1], names)


def _expand(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of many ranges, with the number of the range that each is from."""
    sizes = end - begin
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[owner]


def _occurrences(phrases: Phrases, texts: pa.Array):
    """Words per text, and (window, first word, text) of every occurrence; words count on across texts."""
    words = split_words(texts, ALPHANUMERIC)
    nothing = np.zeros(0, np.int64)
    if not len(words.start) or not len(phrases.windows):
        return words, nothing, nothing
    hashes = words.hashes()
    symbol = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[symbol] == hashes
    # No window crosses a foreign word or the end of a text, or fits a stretch that is too short.
    opens = known.copy()
    opens[1:] &= ~known[:-1] | (words.text[1:] != words.text[:-1])
    stretch = np.cumsum(opens) - 1
    long_enough = np.bincount(stretch[known], minlength=int(opens.sum())) >= phrases.lengths.min()
    places = np.flatnonzero(known)
    places = places[long_enough[stretch[places]]]
    if not len(places):
        return words, nothing, nothing
    # One separator goes before each stretch.
    heads = np.concatenate(([True], np.diff(stretch[places]) != 0))
    at = np.arange(len(places)) + np.cumsum(heads)
    symbols = np.zeros(len(places) + int(heads.sum()), np.int64)
    symbols[at] = symbol[places] + 1
    origin = np.zeros(len(symbols), np.int64)
    origin[at] = places
    index = FMIndex(symbols, len(phrases.vocabulary))
    window, rows = _expand(*index.search(phrases.windows))
    return words, window, origin[index.locate(rows)]


def _hits(phrases: Phrases, texts: pa.Array) -> list[pa.Array]:
    words, window, first = _occurrences(phrases, texts)
    covered = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + phrases.lengths[window], -1)
    hit = np.cumsum(covered[:-1]) > 0
    new_text = np.concatenate(([True], np.diff(words.text) != 0))[:len(hit)]
    before = np.concatenate(([False], hit[:-1]))[:len(hit)]
    after = np.concatenate((hit[1:] & ~new_text[1:], [False]))[:len(hit)]
    begins = np.flatnonzero(hit & (~before | new_text))
    ends = np.flatnonzero(hit & ~after) + 1
    base = np.searchsorted(words.text, np.arange(words.texts))
    spans = pa.StructArray.from_arrays(
        [pa.array(begins - base[words.text[begins]]), pa.array(ends - base[words.text[begins]])],
        ["begin", "end"])
    owner, item = _expand(phrases.item_from[window], phrases.item_from[window + 1]) if len(window) else (window, window)
    found = np.unique(words.text[first[owner]] * (len(phrases.names) + 1) + phrases.items[item]) if len(owner) else owner
    text, item = np.divmod(found, len(phrases.names) + 1)
    count = np.arange(words.texts + 1)
    return [pa.array(words.per_text().astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(words.text[begins], count), pa.int32()), spans),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(text, count), pa.int32()),
                                     pa.array([phrases.names[i] for i in item.tolist()], pa.string()))]


_SPANS = ArrayType(StructType([StructField("begin", LongType()), StructField("end", LongType())]))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[tuple[list, list]]:
    """Benchmark items in blocks of bounded size, so that no more is ever sent to tasks at once."""
    names, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") + 8
        if size >= limit:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        name: str = "benchmark_hits", window_words: int = WINDOW_WORDS,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append a struct: ``n_words``, merged word ``spans`` of benchmark windows, and ``items``.

    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  A window is ``window_words`` consecutive words of an item, or a
    shorter item as a whole.  ``items`` are the ids (as strings, sorted, once each) with a
    window in the text; items with a null id mark words but are not listed.  Null and
    empty texts have no words; an empty benchmark hits nothing; rows and columns all stay.
    """
    spark, columns = docs.sparkSession, docs.columns
    out = docs
    parts = []
    for names, texts in _blocks(benchmark, item_id_col, item_text_col, block_bytes):
        block = spark.sparkContext.broadcast(Phrases.of(names, texts, window_words))
        fields = [StructField(free_name(out, f"{name}_{kind}{len(parts)}"), of) for kind, of in
                  (("words", LongType()), ("spans", _SPANS), ("items", ArrayType(StringType())))]

        def make(block=block):
            return lambda texts: _hits(block.value, texts)

        out = with_text_columns(out, text_col, fields, make, INDEX_BYTES)
        parts.append([f.name for f in fields])
    if not parts:
        return with_benchmark_hits(docs, spark.createDataFrame([("", "")], [item_id_col, item_text_col]),
                                   text_col, item_id_col, item_text_col, name, window_words)
    spans = F.array_sort(F.flatten(F.array(*[p[1] for p in parts])))
    items = F.array_compact(F.flatten(F.array(*[p[2] for p in parts])))
    merged = F.col(parts[0][1]) if len(parts) == 1 else F.aggregate(
        spans, F.array().cast(_SPANS), lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["begin"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["begin"].alias("begin"),
                F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(span))))
    return out.select(*[F.col(f"`{c}`") for c in columns], F.struct(
        F.col(parts[0][0]).alias("n_words"), merged.alias("spans"),
        F.array_sort(F.array_distinct(items)).alias("items")).alias(name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark windows, and a digest of the items found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = with_benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text")
    hits = F.col("benchmark_hits")
    n_hit = F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return marked.select("doc_id", hits["n_words"].alias("n_words"), n_hit.alias("n_hit"),
                         F.size(hits["items"]).cast("long").alias("n_items"),
                         F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))
