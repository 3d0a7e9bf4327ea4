"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from tests.helpers import (
    to_sorted_tuples,
    assert_no_shuffle_skew,
    get_physical_plan,
    measure_shuffle_bytes,
)
from tests.llm.helpers import collect_by_id, with_clashing_columns
from textscreen.errors import ConfigurationError
from textscreen.llm.chat import (
    END,
    START,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
    assemble_conversations,
)
from textscreen.llm.tables import SCHEMAS
from textscreen.operators.frames import create_literal_df

HEADER_STYLE_TEMPLATE = ChatTemplate(
    begin="",
    turn_start="[INST]",
    role_end="[/INST]",
    turn_end="</s>",
    end="",
    escape="\\",
    loss_roles=("assistant", "tool"),
)


def format_and_collect(spark, rows, template=ChatTemplate(), turns_per_part=256):
    turns_df = with_clashing_columns(
        create_literal_df(spark, rows, SCHEMAS["conversations"])
    )
    conversations_df = assemble_conversations(
        format_conversations(turns_df, template, turns_per_part)
    )
    parsed_columns = {
        "turns": parse_turns(col("text"), template),
        "trained": extract_loss_text(col("segments"), template),
    }
    return collect_by_id(conversations_df.withColumns(parsed_columns), "conv_id")


def test_segments_match_template(spark):
    rows = [(1, 1, "assistant", "hello</s>"), (1, 0, "user", "hi")]
    result = format_and_collect(spark, rows, ChatTemplate(loss_on_turn_end=True))[1]
    assert list(map(tuple, result.segments)) == [
        ("<s>", False),
        ("<|im_start|>user\n", False),
        ("hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("hello<\u241b/s>", True),
        ("<|im_end|>\n", True),
        ("</s>", False),
    ]
    assert result.valid and result.text == "".join(
        segment.text for segment in result.segments
    )


@pytest.mark.parametrize("turns_per_part", [1, 2, 256])
def test_reports_all_invalid_role_transitions_for_any_part_size(spark, turns_per_part):
    expected = {
        ("system", "user", "assistant", "tool", "tool", "assistant"): [],
        ("assistant", "user", "assistant"): [(0, START, "assistant")],
        ("user", "user", "assistant", "user"): [(1, "user", "user"), (3, "user", END)],
        ("user", "robot", "assistant"): [
            (1, "user", "robot"),
            (2, "robot", "assistant"),
        ],
    }
    rows = [
        (n, *turn, "x") for n, roles in enumerate(expected) for turn in enumerate(roles)
    ]
    result = format_and_collect(spark, rows, turns_per_part=turns_per_part)
    for conv_id, (roles, violations) in enumerate(expected.items()):
        assert list(map(tuple, result[conv_id].violations)) == violations
        assert result[conv_id].valid == (not violations)
        assert tuple(turn.role for turn in result[conv_id].turns) == roles
        assert (
            result[conv_id].text.count("<s>") == result[conv_id].text.count("</s>") == 1
        )


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_STYLE_TEMPLATE])
def test_text_and_roles_cannot_inject_control_strings(spark, template):
    rng = random.Random(3)
    fragments = [*template.control_strings, template.escape, "/s>", "$1", *"<[\n\\a%"]

    def make_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    conversations = [
        [(make_payload(), make_payload()), ("assistant", make_payload())] * 2
        for _ in range(200)
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    result = format_and_collect(spark, rows, template)
    for conv_id, turns in enumerate(conversations):
        assert list(map(tuple, result[conv_id].turns)) == turns
        assert result[conv_id].trained == 2 * turns[1][1]
        loss_texts = [
            segment.text for segment in result[conv_id].segments if segment.loss
        ]
        assert not any(
            marker in text for marker in template.control_strings for text in loss_texts
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\U0001f600[INST]" * 100_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (None, -900, None, None),
        (7, 2**62, "assistant", long_text),
    ]
    result = format_and_collect(spark, rows)
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert list(map(tuple, result[None].turns)) == expected
    assert result[7].trained == long_text
    assert format_and_collect(spark, []) == {}


def test_formats_long_conversation_without_skew_or_python_udfs(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    turns_df = spark.range(60_000).selectExpr(
        "0L AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "md5(string(id)) AS text",
    )
    parts_df = format_conversations(turns_df, turns_per_part=16)
    assert "Python" not in get_physical_plan(parts_df)
    assert_no_shuffle_skew(parts_df.select(length("text")))
    assert to_sorted_tuples(parts_df.agg(F.sum(size("violations")))) == [(0,)]


@pytest.mark.parametrize("turn", [3, None])
def test_duplicate_turn_numbers_respect_part_size_limit(spark, turn):
    tied_turns = [("user", f"{n:03}") for n in range(150)] + [
        ("assistant", "again")
    ] * 150
    rows = [
        (1, 0, "system", "first"),
        *((1, turn, *message) for message in tied_turns),
        (2, 0, "user", "hi"),
    ]
    turns_df = create_literal_df(spark, rows, SCHEMAS["conversations"])
    parts = (
        format_conversations(turns_df, turns_per_part=16).where("conv_id = 1").collect()
    )
    assert max(part.text.count("<|im_start|>") for part in parts) == 16
    assert sorted(part.part for part in parts) == list(range(len(parts)))
    result = format_and_collect(spark, rows, turns_per_part=16)
    assert list(map(tuple, result[1].turns)) == [
        ("system", "first"),
        *sorted(tied_turns),
    ]
    assert result == format_and_collect(spark, rows, turns_per_part=1000)


def test_short_conversation_texts_are_shuffled_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    text_expr = (
        "array_join(transform(sequence(1, 30), n -> md5(string(id * 30 + n))), '')"
    )
    turns_df = spark.range(4000).selectExpr(
        "id div 4 AS conv_id",
        "id % 4 AS turn",
        "'user' AS role",
        f"{text_expr} AS text",
    )
    result = assemble_conversations(format_conversations(turns_df)).select(
        length("text"), "valid"
    )
    distinct_shuffles = set(map(tuple, measure_shuffle_bytes(result)))
    assert sum(map(sum, distinct_shuffles)) < 1.3 * 4000 * 30 * 32


@pytest.mark.parametrize(
    "fields", [{"escape": ""}, {"escape": "<"}, {"turn_start": "## "}, {"role_end": ""}]
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ConfigurationError):
        ChatTemplate(**fields)
