"""Chat formatting of records in many layouts.

The set of a record's nested field paths is hashed; the fingerprint selects a declarative
mapping to canonical (role, text) turns.  A template then writes the turns as one
string, in which control strings inside texts are escaped reversibly, and marks what to train on.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType)

from riskloom.llm.words import free_name, with_text_columns


class Layout(NamedTuple):
    """How one layout maps to turns.

    ``turns`` lists (role, path) for layouts with a field per turn, or is a
    path to a list with ``role`` and ``text`` fields in each entry.  Fields in
    ``optional`` may be missing.
    """

    turns: tuple[tuple[str, str], ...] | str
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout("messages[]", "role", "content"),
    Layout("messages[]", "role", "content[].text"),
    Layout("conversations[]", "from", "value", ("system",)),
    Layout("turns[]", "role", "text"),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout((("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
    Layout((("user", "question"), ("assistant", "answer"))),
)
#: Names that layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, END = "<|im_start|>", "<|im_end|>"
#: Strings that some chat template gives a meaning; none is left in a formatted text but the template's own.
CONTROL = (TURN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))
_UNESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string; ``unescape`` takes one away."""
    return _ESCAPED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPED.sub(lambda m: m[0][:-1], text)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all leaves of a record; entries of a list share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, path + "[]")}
    return {path}


def fingerprint(paths: Iterable[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def _leaves(layout: Layout) -> set[str]:
    if isinstance(layout.turns, str):
        return {f"{layout.turns}.{layout.role}", f"{layout.turns}.{layout.text}", *layout.optional}
    return {path for _, path in layout.turns}


_KNOWN = set().union(*map(_leaves, LAYOUTS))
_BY_FINGERPRINT = {
    fingerprint(_leaves(layout) - set(left_out)): layout for layout in LAYOUTS
    for n in range(len(layout.optional) + 1) for left_out in combinations(layout.optional, n)}


def _text(value: Any) -> str:
    if isinstance(value, list):
        return "".join(_text(v.get("text") if isinstance(v, dict) else v) for v in value)
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: Any) -> list[tuple[str, str]] | None:
    """(role, text) turns of a record, or None if no layout has its fingerprint.

    Fields that no layout uses don't count.  Null roles and texts are empty; an
    optional field without text makes no turn.
    """
    layout = _BY_FINGERPRINT.get(fingerprint(field_paths(record) & _KNOWN))
    if layout is None:
        return None
    if not isinstance(layout.turns, str):
        return [(role, _text(record[path])) for role, path in layout.turns
                if path in record and (path not in layout.optional or record[path])]
    entries = record[layout.turns.removesuffix("[]")]
    system = [("system", _text(record[path])) for path in layout.optional if record.get(path)]
    return system + [(ROLES.get(_text(e.get(layout.role)), _text(e.get(layout.role))),
                      _text(e.get(layout.text.partition("[]")[0]))) for e in entries]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The template's string, and the code-point spans of assistant texts to train on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = TURN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(TURN).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


_SPANS = ArrayType(StructType([StructField("begin", LongType()), StructField("end", LongType())]))


def format_chats(records: DataFrame, json_col: str = "record", name: str = "chat") -> DataFrame:
    """Append a struct: the ``formatted`` conversation and the ``loss`` spans in it.

    ``json_col`` holds one JSON record per row, in any known layout.  ``formatted`` is null for
    null or broken JSON and for unknown layouts.  Rows and columns all stay.
    """
    columns = [F.col(f"`{c}`") for c in records.columns]
    fields = [StructField(free_name(records, f"{name}_text"), StringType()),
              StructField(free_name(records, f"{name}_loss"), _SPANS)]

    def one(record: str | None) -> tuple[str | None, list[dict[str, int]]]:
        try:
            turns = canonical_turns(json.loads(record or ""))
        except ValueError:
            turns = None
        if turns is None:
            return None, []
        formatted, spans = format_turns(turns)
        return formatted, [{"begin": b, "end": e} for b, e in spans]

    def make():
        def columns_of(texts: pa.Array) -> list[pa.Array]:
            made = [one(t.as_py()) for t in texts]
            spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            return [pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], spans)]
        return columns_of

    return with_text_columns(records, json_col, fields, make).select(
        *columns, F.struct(F.col(fields[0].name).alias("formatted"), F.col(fields[1].name).alias("loss")).alias(name))


def gather_turns(turns: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with a row per turn.

    Rows are in order of ``turn`` (null first), then role and text, so that repeated turns
    have a fixed order too.
    """
    text = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("turn"), text.alias("message")))), lambda m: m["message"])
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, loss in zip(*[column.to_pylist() for column in batch.columns]):
                read = read_turns(formatted)
                trained = "".join(unescape(formatted[s["begin"]:s["end"]]) for s in loss)
                rows.append((conv_id, len(read), _sha("".join(f"{r}\n{t}\n" for r, t in read)),
                             len(trained), _sha(trained), len(formatted)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema_names, row)) for row in rows],
                                             schema=pa.schema(list(zip(schema_names, arrow_types))))

    schema_names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    arrow_types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    chats = format_chats(gather_turns(turns)).select(F.col("conv_id").cast("long"), "chat.formatted", "chat.loss")
    return chats.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
