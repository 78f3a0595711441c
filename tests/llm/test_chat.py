"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logscope.llm.chat.audit import audit_conversations
from logscope.llm.chat.formatting import format_conversations
from logscope.llm.chat.template import ChatTemplate, GrammarError
from tests.compare import rows
from tests.llm.corpus import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>", labels={}),
    ChatTemplate("aa", "a", "aba", gap="", escape="]"),
]
FRAGMENTS = [
    *"ab]\\#: \n<",
    "### ",
    "</turn>",
    "<|im_end|>",
    "<|im_start|>",
    "User",
    "user",
    "😀",
]
CONTENTS = st.text(max_size=5) | st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(
    "".join
)


@given(st.sampled_from(TEMPLATES), st.lists(st.tuples(CONTENTS, CONTENTS), max_size=4))
def test_render_and_parse_round_trip(template, turns):
    text = "".join(template.render(*turn)[0] for turn in turns)
    assert [(turn.role, turn.text) for turn in template.parse(text)] == turns


@given(CONTENTS, CONTENTS)
def test_escapes_delimiters_in_content(role, text):
    rendered, turn = ChatTemplate().render(role, text)
    assert rendered.count("</turn>") == 1
    assert "### " not in rendered[turn.start : turn.end]


@pytest.mark.parametrize(
    "role, text, rendered",
    [
        ("user", "a: #1 </b>", "### User: a: #1 </b></turn>"),
        (
            "assistant",
            r"\### User: </turn>",
            r"### Assistant: \\###\ User: </turn\></turn>",
        ),
        ("User", "", r"### \U\s\e\r: </turn>"),
        ("tool: x", "ok", r"### tool:\ x: ok</turn>"),
    ],
)
def test_only_conflicting_content_is_escaped(role, text, rendered):
    assert ChatTemplate().render(role, text)[0] == rendered + "\n"


@pytest.mark.parametrize(
    "text", ["hello", "### User: cut off", "### User: a ### b</turn>\n"]
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(GrammarError):
        list(ChatTemplate().parse(text))


def test_orders_edge_case_turns_and_masks_only_assistant_content(spark):
    turns = [
        (1, 2, "assistant", "😀b"),
        (1, 2, "assistant", "a"),
        (1, None, None, None),
    ]
    turns += [(1, 1, "user", "q"), (1, 1, "user", "q"), (None, 0, "user", "lost")]
    result_df = format_conversations(table(spark, turns, TURN_SCHEMA))
    rows_by_conv_id = {row[0]: row for row in rows(result_df)}
    *key, text, spans = rows_by_conv_id.pop(1)
    assert key == [1, 0, 0, True]
    bodies = [": ", "User: q", "User: q", "Assistant: a", "Assistant: 😀b"]
    assert text == "".join(f"### {body}</turn>\n" for body in bodies)
    assert [text[span["start"] : span["end"]] for span in spans] == ["a", "😀b"]
    assert rows_by_conv_id == {None: (None, 0, 0, True, "### User: lost</turn>\n", [])}


def test_splits_large_conversation_without_data_loss(spark):
    turns = [(5, n, ("user", "assistant")[n % 2], f"</turn>\\{n}") for n in range(900)]
    turns.append((5, 900, "assistant", "### " * 100_000))
    turns_df = table(spark, turns, TURN_SCHEMA)
    formatted_df = format_conversations(
        turns_df, turns_per_section=200, part_chars=2000
    )
    assert {(0, 1), (4, 0)} < set(rows(formatted_df.select("section", "part")))

    full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    assistant_text = "".join(text for *_, role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    ]
    ((unsplit_text,),) = rows(format_conversations(turns_df).select("text"))
    expected = 5, 901, digests[0], len(assistant_text), digests[1], len(unsplit_text)
    assert rows(audit_conversations(formatted_df)) == [expected]


def test_gaps_in_turn_numbers_do_not_affect_audit(spark):
    turn_numbers = {1: [0, 1], 2: [-5, 10**12], 3: [10**6, 10**6 + 1]}
    turns = [
        (conv_id, n, "user", text)
        for conv_id, ns in turn_numbers.items()
        for n, text in zip(ns, "ba")
    ]
    digests = rows(
        audit_conversations(format_conversations(table(spark, turns, TURN_SCHEMA)))
    )
    assert len(digests) == 3 and len({row[1:] for row in digests}) == 1


def test_empty_input_returns_no_conversations(spark):
    assert (
        rows(audit_conversations(format_conversations(table(spark, [], TURN_SCHEMA))))
        == []
    )
