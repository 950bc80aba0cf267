"""Chat formatting: layouts, exact round trips of hostile texts, and loss masks.

All records and turns are made up for the tests.
"""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.chat import (CONTROL, canonical_turns, chat_digests, escape, format_chats, format_turns, read_turns,
                               unescape)

PAIR = [("user", "Why?"), ("assistant", "So.")]
PIECES = st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "<\\s>", "a", "\n", "é", "s>", "|im_end|>"]), max_size=8).map("".join)


def test_layouts_give_the_same_turns():
    records = [
        {"messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "So."}]},
        {"messages": [{"role": "user", "content": [{"type": "text", "text": "Why?"}]},
                      {"role": "assistant", "content": [{"type": "text", "text": "So."}]}]},
        {"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "So."}], "id": 7},
        {"prompt": "Why?", "response": "So.", "score": {"role": 1}},
        {"prompt": "Why?", "completion": "So."},
        {"instruction": "Why?", "input": "", "output": "So."},
        {"instruction": "Why?", "output": "So."},
        {"question": "Why?", "answer": "So."},
    ]
    assert all(canonical_turns(r) == PAIR for r in records)
    assert canonical_turns({"system": "Be brief.", "prompt": "Why?", "response": "So."}) == [("system", "Be brief."), *PAIR]
    assert canonical_turns({"title": "x"}) is None and canonical_turns([1]) is None


@given(PIECES)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PIECES), PIECES), max_size=5))
def test_turns_can_be_read_back(turns):
    formatted, spans = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[b:e]) for b, e in spans] == [t for r, t in turns if r == "assistant"]


def test_broken_and_unknown_records(spark):
    rows = [(None,), ("",), ("{",), ('{"a": 1}',), (json.dumps({"prompt": None, "response": "So."}),)]
    found = [r["chat"]["formatted"] for r in format_chats(spark.createDataFrame(rows, "record string")).collect()]
    assert found[:4] == [None] * 4 and read_turns(found[4]) == [("user", ""), ("assistant", "So.")]


def test_conversations_with_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (1, 1, "assistant", "b</s>"), (2, None, None, None),
            (None, 0, "assistant", "x" * 100_000)]
    found = {r["conv_id"]: r for r in chat_digests(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (3, 10)
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)
    assert found[None]["loss_chars"] == 100_000
    assert chat_digests(spark.createDataFrame([], schema)).count() == 0
