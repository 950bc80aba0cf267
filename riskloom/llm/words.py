"""Vectorised access to the words of Arrow text columns, and column-adding Arrow stages.

Texts are handled as UTF-8 bytes: every separator that the operators use is an
ASCII character, so byte classes split words exactly as code-point classes do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text that one vectorised step holds; a longer text is a step of its own.
STEP_BYTES = 512 << 10

_BYTES = np.arange(256)
#: Everything but the space and the characters from tab to carriage return.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII digits, lower-case letters and every character beyond ASCII.
ALPHANUMERIC = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
                | (_BYTES >= 128))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BYTE_KEYS = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data``, and the text each word stands in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    texts: int

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word, mixed so that any of its bits can be used."""
        n = len(self.data)
        if not len(self.start):
            return np.zeros(0, np.uint64)
        power, inverse = _powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * power[:n], out=sums[1:])
        h = (sums[self.end] - sums[self.start]) * inverse[self.start]
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        return h ^ (h >> np.uint64(33))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash step and of its inverse, kept for the next call if of usual length."""
    if len(_POWERS[0]) >= n:
        return _POWERS
    made = []
    for base in (_STEP, _STEP_INVERSE):
        p = np.full(max(n, STEP_BYTES), base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    if n <= 2 * STEP_BYTES:
        _POWERS[:] = made
    return made


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and where each begins; null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z, then take the longest runs of ``word_bytes`` in each text."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = at[:-1] < at[1:]
    first, last = at[:-1][filled], at[1:][filled] - 1
    begins[first] = inside[1:-1][first]
    ends[last] = inside[1:-1][last]
    start = np.flatnonzero(begins)
    text = np.searchsorted(at, start, side="right") - 1
    return Words(data, start, np.flatnonzero(ends) + 1, text, len(texts))


def steps(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of at most ``limit`` bytes, or of one longer text."""
    sizes = np.diff(text_bytes(texts)[1])
    begin = total = 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > limit:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(df: DataFrame, text_col: str, fields: list[StructField],
                      make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                      limit: int = STEP_BYTES) -> DataFrame:
    """Append columns computed from a text column in Arrow batches; all rows and columns stay.

    ``make`` runs once per task and returns the function that maps some texts
    to one array for each of ``fields``.
    """
    position = df.columns.index(text_col)

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = make()
        for batch in batches:
            for begin, end in steps(batch.column(position), limit):
                part = batch.slice(begin, end - begin)
                made = columns(part.column(position))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *made], names=[*part.schema.names, *[f.name for f in fields]])

    return df.mapInArrow(stage, StructType([*df.schema.fields, *fields]))
