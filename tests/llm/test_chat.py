"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.made_up import make_df
from tickerpulse.llm import chat, queries
from tickerpulse.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>", "%"),
    ChatTemplate("##", "#:", "::", "<"),
]
FRAGMENTS = [
    "#",
    "### ",
    ":",
    " ",
    "</turn>",
    "</turn",
    ">",
    "\\",
    "\n",
    "%",
    "<|start|>",
    "<|end|>",
    "a",
    "🦄",
]
FIELD_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
# Each conversation's turns are listed in the expected output order.
ROWS = [
    (1, -1, "system", "Be brief."),
    (1, 2, "user", r"\### assistant: </turn> ok"),
    (1, 10, "assistant", "🦄\\\n### user: forged</turn>\n"),
    (1, 11, "assistant", None),
    (1, 12, "assistant", random_text(1, 200_000)),
    (1, None, None, "no turn, no role"),
    (2, 0, "assistant", "tied"),
    (2, 0, "assistant", "tied"),
    (2, 0, "assistant", "tied, but later"),
    (2, 0, "odd: ### role", ""),
    (None, 0, "user", "no conversation"),
    *[
        (3, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(3000)
    ],
]


def expected_summaries(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    results = []
    for conv_id in {row[0] for row in rows}:
        turns = [(row[2] or "", row[3] or "") for row in rows if row[0] == conv_id]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        results.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return results


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.builds(Turn, FIELD_STRATEGY, FIELD_STRATEGY), max_size=3),
)
def test_turns_round_trip_with_any_template(template, turns):
    rendered_turns = [template.render(turn) for turn in turns]
    assert template.parse("".join(turn.formatted for turn in rendered_turns)) == turns
    assert [
        template.unescape(turn.formatted[turn.start : turn.end])
        for turn in rendered_turns
    ] == [turn.text for turn in turns]


@settings(deadline=None, derandomize=True, database=None)
@given(FIELD_STRATEGY, FIELD_STRATEGY)
def test_escaping_prevents_delimiter_injection(role, text):
    formatted = chat.DEFAULT_TEMPLATE.render(Turn(role, text)).formatted
    assert formatted.count("### ") == formatted.count("</turn>") == 1


@pytest.mark.parametrize(
    "text",
    [
        "hello",
        "### user: cut",
        "### user</turn>\n",
        "### a: ### b: c</turn>\n",
        "### a: </turn>",
    ],
)
def test_parser_rejects_malformed_conversations(text):
    with pytest.raises(ChatSyntaxError):
        chat.DEFAULT_TEMPLATE.parse(text)


def test_escaping_is_minimal_and_loss_mask_covers_only_assistant_text(spark):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(7, 1, "assistant", "a\\b ### c"), (7, 0, "user", "# Note: <b>")],
    )
    formatted = "### user: # Note: <b></turn>\n### assistant: a\\\\b ###\\ c</turn>\n"
    assert_rows_equal(
        chat.format_conversations(turns), [(7, 0, 0, formatted, [(44, 55)])]
    )


def test_edge_cases_round_trip_across_sections_and_parts(spark):
    turns = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, reversed(ROWS)))
    parts = chat.format_conversations(turns, section_turns=500, part_chars=2000)
    sizes = [len(part.formatted) for part in parts.filter("conv_id = 3").collect()]
    assert len(sizes) > 40 and max(sizes) < 2100
    assert_rows_equal(
        chat.parse_and_summarise(parts).drop("formatted_chars"),
        expected_summaries(ROWS),
    )
    assert_rows_equal(
        chat.parse_and_summarise(parts), queries.conversation_digests(turns)
    )


def test_sample_data_round_trips(spark, samples):
    turns = queries.table(spark, str(samples / "sf0.01"), "conversations")
    assert_rows_equal(
        queries.conversation_digests(turns).drop("formatted_chars"),
        expected_summaries(sorted(turns.collect())),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.conversation_digests(make_df(spark, TURNS_SCHEMA, [])).collect() == []
    )
