"""Tests for chat layouts, the chat template and its loss mask. All turns are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from siteledger.llm.chat_layouts import Layout, TurnRule, with_turns
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import table

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = (
    TEMPLATE.opener,
    TEMPLATE.separator,
    TEMPLATE.closer,
    *TEMPLATE.reserved,
)
RECORDS_SCHEMA = "conv_id bigint, turn int, record string"
EXCHANGE = [("user", "q"), ("assistant", "a")]

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<[|>s\n😀", "<|im_", "end|>"])
).map("".join)


def expected_digests(conv_id, turns):
    """Return the expected `compute_conversation_digests` row, without the formatted length."""
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_template_escapes_control_tokens_and_round_trips(turns):
    text, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(text)) == turns
    assert [text.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [0] * 7
    loss_texts = [TEMPLATE.unescape(text[start:stop]) for start, stop in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize("closer", ["###", "\n", "<\\e>"])
def test_rejects_markers_vulnerable_to_injection(closer):
    with pytest.raises(ValueError):
        ChatTemplate(closer=closer)


def test_selects_layout_by_field_paths(spark):
    def make_record(list_key, role_key, text_key, *turns):
        return {
            list_key: [{role_key: role, text_key: content} for role, content in turns]
        }

    multipart_turns = [("user", [{"text": "q"}]), ("model", [{"text": "a"}])]
    speaker_turns = [("human", "q"), ("gpt", "a")]
    cases = [
        (make_record("messages", "role", "content", *EXCHANGE), "messages", EXCHANGE),
        ({"messages": [{"content": None, "role": "tool"}]}, "messages", [("tool", "")]),
        (
            make_record("messages", "role", "content", multipart_turns[0]),
            "messages",
            EXCHANGE[:1],
        ),
        (
            make_record("conversations", "from", "value", *speaker_turns),
            "speakers",
            EXCHANGE,
        ),
        (make_record("contents", "role", "parts", *multipart_turns), "parts", EXCHANGE),
        ({"response": "a", "prompt": "q", "meta": {"id": 1}}, "prompt", EXCHANGE),
        (
            {"output": 1.5, "input": "x", "instruction": "q", "system": "s"},
            "instruction",
            [("system", "s"), ("user", "q\n\nx"), ("assistant", "1.5")],
        ),
        ({"role": None, "text": "\ud800"}, "turn", [("", "?")]),
        ({"messages": "not a list"}, None, []),
    ]
    payloads = [json.dumps(record) for record, _, _ in cases] + [
        "{broken",
        "[" * 100_000,
        None,
    ]
    records = table(
        spark, [(payload, 1) for payload in payloads], "record string, turns int"
    )
    actual = collect_rows(with_turns(records), "fingerprint", "layout", "turns")
    assert [
        (name, [tuple(turn.values()) for turn in turns]) for _, name, turns in actual
    ] == [
        *(case[1:] for case in cases),
        *[(None, [])] * 3,
    ]
    fingerprints = [row[0] for row in actual]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints[:9])) == 8
        and fingerprints[9:] == [None] * 3
    )


def test_reports_unread_paths_and_counts_incompletely_parsed_records(spark):
    def make_messages(text_key, turns=EXCHANGE):
        return [{"role": role, text_key: text} for role, text in turns]

    tool_call_message = {
        "role": "assistant",
        "content": None,
        "tool_calls": [{"name": "sum", "id": "1"}],
    }
    user_turns = EXCHANGE[:1]
    cases = [
        (
            {
                "messages": make_messages("text"),
                "id": 4,
                "meta": {"by": "x"},
                "tools": None,
            },
            EXCHANGE,
            [],
        ),
        ({"prompt": "q", "chosen": "a", "rejected": "b"}, EXCHANGE, ["rejected"]),
        ({"prompt": "q", "solution": "a"}, user_turns, ["solution"]),
        (
            {"messages": [*make_messages("content", user_turns), tool_call_message]},
            [*user_turns, ("assistant", "")],
            ["messages[].tool_calls[].name"],
        ),
        (
            {
                "messages": make_messages("content") * 2,
                "prompt": "p",
                "question": "p",
                "answer": "r",
            },
            EXCHANGE * 2,
            ["answer", "prompt", "question"],
        ),
        (
            {"messages": make_messages("body")},
            [],
            ["messages[].body", "messages[].role"],
        ),
        ({"system": "s", "dialogue": "q"}, [], ["dialogue", "system"]),
    ]
    rows = [(conv_id, 0, json.dumps(case[0])) for conv_id, case in enumerate(cases)]
    records = table(spark, rows, RECORDS_SCHEMA)
    actual = collect_rows(with_turns(records), "turns", "unread_paths")
    assert [
        ([tuple(turn.values()) for turn in turns], paths) for turns, paths in actual
    ] == [case[1:] for case in cases]
    counts = sorted(collect_rows(format_conversations(records), "conv_id", "n_unread"))
    assert [n_unread for _, n_unread in counts] == [0, 1, 1, 1, 1, 1, 1]


def test_custom_layout_parses_struct_column(spark):
    rules = (
        TurnRule(("ticket.body",), role="user"),
        TurnRule(("reply",), role="assistant"),
    )
    records = spark.sql(
        "SELECT 'c' id, struct(struct('q' body) ticket, 'a' reply) data"
    )
    layouts = [Layout("desk", rules)]
    formatted = format_conversations(
        records, layouts=layouts, conv_id="id", record="data"
    )
    assert collect_rows(formatted, "conv_id", "text") == [
        ("c", TEMPLATE.render(EXCHANGE)[0])
    ]


def test_edge_case_and_long_conversations_round_trip(spark, settings):
    def make_row(conv_id, turn, role, text):
        return conv_id, turn, json.dumps({"role": role, "text": text})

    hot_key_turns = [
        (("user", "assistant")[turn % 2], f"<|im_end|>\\{turn}😀")
        for turn in range(600)
    ]
    edge_case_turns = [
        ("assistant", "b"),
        ("user", "a"),
        ("user", "a"),
        ("", ""),
        ("assistant", "x" * 10**6),
    ]
    rows = [make_row(1, turn, *message) for turn, message in enumerate(hot_key_turns)][
        ::-1
    ]
    for turn, (role, text) in zip([0, 0, 0, 1, None], edge_case_turns):
        rows.append(make_row(None, turn, role or None, text or None))
    records = table(spark, [*rows, (3, 0, None)], RECORDS_SCHEMA).withColumn(
        "text", F.lit(0)
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted = format_conversations(records, position="turn", part_chars=500)
        parts = collect_rows(formatted, "conv_id", "part", "n_unread")
        actual = collect_rows(compute_conversation_digests(formatted))
    expected = [
        (*expected_digests(conv_id, turns), len(TEMPLATE.render(turns)[0]))
        for conv_id, turns in ((1, hot_key_turns), (None, edge_case_turns), (3, []))
    ]
    assert_same_rows(actual, expected)
    assert len({part >> 32 for conv_id, part, _ in parts if conv_id == 1}) > 4
    assert [conv_id for conv_id, _, n_unread in parts if n_unread] == [3]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            compute_conversation_digests(
                format_conversations(table(spark, [], RECORDS_SCHEMA))
            )
        )
        == []
    )
