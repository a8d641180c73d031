"""Tests for chat formatting and validation. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest

from splitmart.llm.chat import INSTRUCT_TEMPLATE, format_turns, validate_conversations
from splitmart.llm.corpus import create_local_df
from tests.llm.samples import prose, add_conflicting_columns


def make_turns_df(spark, rows):
    return create_local_df(
        spark, list(rows), "conv_id long, turn long, role string, text string"
    )


def get_segments(formatted, conv_id) -> list[tuple[str, bool]]:
    turns = sorted(
        (row.position, row.segments) for row in formatted if row.conv_id == conv_id
    )
    assert [position for position, _ in turns] == list(range(len(turns)))
    return [tuple(segment) for _, segments in turns for segment in segments]


def parse_conversation(formatted, conv_id) -> list[tuple[str, str]]:
    return list(
        INSTRUCT_TEMPLATE.parse(
            "".join(text for text, _ in get_segments(formatted, conv_id))
        )
    )


def test_format_turns_produces_expected_segments(spark):
    rows = [(1, 7, "assistant", "a\\b</s>"), (1, 2, "user", "[INST] hi")]
    assistant = replace(INSTRUCT_TEMPLATE.roles["assistant"], learn_closing=True)
    roles = {**INSTRUCT_TEMPLATE.roles, "assistant": assistant}
    formatted = format_turns(
        make_turns_df(spark, rows), replace(INSTRUCT_TEMPLATE, roles=roles)
    ).collect()
    assert get_segments(formatted, 1) == [
        ("<s>[INST]", False),
        (r"[\INST] hi", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        (r"a\\b<\/s>", True),
        ("</s>", True),
    ]


def test_validation_finds_first_illegal_turn(spark):
    expected = {
        "system user assistant": (None, True),
        "user assistant tool tool assistant": (None, True),
        "user assistant user": (None, False),
        "assistant": (0, False),
        "user user assistant": (1, False),
        "user assistant system user assistant": (2, False),
        "user narrator assistant": (1, False),
    }
    rows = [
        (n, *turn, "")
        for n, roles in enumerate(expected)
        for turn in enumerate(roles.split())
    ]
    actual = sorted(
        validate_conversations(format_turns(make_turns_df(spark, rows))).collect()
    )
    assert [(row.first_illegal, row.valid) for row in actual] == list(expected.values())


def test_long_conversation_with_control_strings_round_trips(large):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.markers, *"\\<>[]/s\n😀", "INST", "SYS"]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (rng.choice([*INSTRUCT_TEMPLATE.roles, generate_text()]), generate_text())
        for _ in range(3000)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "short")]
    formatted = format_turns(
        make_turns_df(large, rng.sample(rows, len(rows)))
    ).collect()
    assert parse_conversation(formatted, 1) == turns
    loss_texts = [
        INSTRUCT_TEMPLATE.unescape(text)
        for text, loss in get_segments(formatted, 1)
        if loss
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]
    transitions = {
        name: role.followed_by for name, role in INSTRUCT_TEMPLATE.roles.items()
    }
    assert {row.position for row in formatted if row.legal and row.position} == {
        n for n in range(1, 3000) if turns[n][0] in transitions.get(turns[n - 1][0], ())
    }


def test_handles_nulls_duplicates_and_empty_input(spark):
    long_text = prose(1, 40_000)
    rows = [
        (1, None, "user", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", None),
        (1, 0, None, "z"),
        (None, None, None, None),
    ]
    formatted = format_turns(
        add_conflicting_columns(make_turns_df(spark, rows))
    ).collect()
    user_turns = [("user", text) for text in ("", "b", "b", long_text)]
    assert parse_conversation(formatted, 1) == [("", "z"), *user_turns]
    assert parse_conversation(formatted, None) == [("", "")]
    assert validate_conversations(format_turns(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize("begin", ["<", "[INST]x", "x[IN", "a\\b"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT_TEMPLATE, begin=begin)
