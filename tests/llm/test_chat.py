"""Tests for chat template formatting, using synthetic conversations."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    every,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tests.helpers import get_final_plan, create_df, settings
from weatherframe.llm.chat import (
    REJECTED,
    ChatTemplate,
    format_chats,
    extract_loss_text,
    parse_turns,
    explode_segments,
)
from weatherframe.llm.tables import SCHEMAS

BRACKET_TEMPLATE = ChatTemplate(
    opening="<|", separator=">\n", closing="<|end>", control_strings=("<|",), escape="~"
)


def create_turns_df(spark, rows):
    return create_df(spark, SCHEMAS["conversations"], rows)


def parse_formatted_chats(parts_df, template=ChatTemplate()):
    turns_col = parse_turns(col("formatted"), template)
    loss_col = extract_loss_text(col("segments"), template)
    parsed = {}
    for conv_id, turns, loss_text in (
        parts_df.orderBy("part").select("conv_id", turns_col, loss_col).collect()
    ):
        prev_turns, prev_loss_text = parsed.get(conv_id, ([], ""))
        parsed[conv_id] = prev_turns + turns, prev_loss_text + loss_text
    return parsed


def test_segments_have_expected_text_loss_flags_and_states(spark):
    parts_df = format_chats(
        create_turns_df(spark, [(1, 9, "assistant", "### \\"), (1, 2, "user", "Hi")])
    )
    segments_df = explode_segments(parts_df)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(segments_df))
    assert segments_df.orderBy("position").select(
        "text", "loss", "state"
    ).collect() == [
        ("### user: ", False, "asked"),
        ("Hi", False, "asked"),
        ("</turn>\n", False, "asked"),
        ("### assistant: ", False, "answered"),
        ("\\1 \\0", True, "answered"),
        ("</turn>\n", False, "answered"),
    ]


@pytest.mark.parametrize("block_turns", [2, 256])
def test_states_match_reference_state_machine(spark, block_turns):
    rng, template = random.Random(1), ChatTemplate()
    rows, expected = [], []
    for conv_id in range(150):
        states = ["start"]
        for turn in range(-3, rng.choice([-2, 0, 3, 9])):
            transitions = template.transitions.get(states[-1], {})
            role = rng.choice(
                [*transitions] * 30 + ["system", "user", "assistant", "robot"]
            )
            states.append(transitions.get(role, REJECTED))
            rows.append((conv_id, turn, role, "text"))
        status_flags = states[-1] != REJECTED, states[-1] == "answered"
        expected += [
            (conv_id, 3 * i, state, *status_flags) for i, state in enumerate(states[1:])
        ]
    rng.shuffle(rows)
    segments_df = explode_segments(
        format_chats(create_turns_df(spark, rows), template, block_turns)
    )
    headers_df = segments_df.where("kind = 'header'")
    actual = headers_df.select(
        "conv_id", "position", "state", "valid", "complete"
    ).collect()
    assert sorted(actual) == expected
    assert {row[3:] for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(2)
    fragments = [
        *"#\\~0123 :\n<|>é😀",
        "###",
        "</turn>",
        "</turn",
        "<|end>",
        "### assistant: ",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def generate_conversation():
        return [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(3)]

    def get_assistant_text(messages):
        return "".join(text for role, text in messages if role == "assistant")

    chats = {n: generate_conversation() for n in range(400)}
    rows = [
        (n, turn, *message)
        for n, messages in chats.items()
        for turn, message in enumerate(messages)
    ]
    actual = parse_formatted_chats(
        format_chats(create_turns_df(spark, rows), template), template
    )
    assert actual == {
        n: (messages, get_assistant_text(messages)) for n, messages in chats.items()
    }


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "</turn>" * 300_000
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    rows += [
        (2, 0, None, None),
        (None, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    assert parse_formatted_chats(format_chats(create_turns_df(spark, rows))) == {
        1: ([("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "z")], "z"),
        2: ([("", "")], ""),
        None: ([("user", ""), ("assistant", long_text)], long_text),
    }
    assert parse_formatted_chats(format_chats(create_turns_df(spark, []))) == {}


def test_parts_are_numbered_consecutively_and_concatenate_to_full_conversation(spark):
    turn_numbers = [0, 1, 2, 3, 40, 41]
    turns_df = create_turns_df(
        spark, [(1, n, ("user", "assistant")[n % 2], f"#{n}\\") for n in turn_numbers]
    )
    (full_chat,) = format_chats(turns_df).collect()
    parts = format_chats(turns_df, block_turns=2).orderBy("part").collect()
    assert [(row.part, row.n_parts) for row in parts] == [(0, 3), (1, 3), (2, 3)]
    assert "".join(row.formatted for row in parts) == full_chat.formatted
    assert [segment for row in parts for segment in row.segments] == full_chat.segments


def test_long_conversation_is_distributed_across_partitions(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    turn_columns = {
        "conv_id": lit(1),
        "turn": col("id"),
        "role": role,
        "text": expr("uuid()"),
    }
    segments_df = explode_segments(
        format_chats(spark.range(200_000).withColumns(turn_columns))
    )
    aggregates = count_distinct("position"), F.max("position"), every("complete")
    with_partition_id_df = segments_df.withColumn("task", spark_partition_id())
    assert with_partition_id_df.agg(*aggregates, F.max("task") > 1).first() == (
        600_000,
        599_999,
        True,
        True,
    )


@pytest.mark.parametrize("turn", [None, 7])
def test_part_size_is_bounded_when_all_rows_share_a_turn_number(spark, turn):
    messages = [("user", "same")] * 500 + [
        ("assistant", f"text {n:03}") for n in range(505)
    ]
    turns_df = create_turns_df(
        spark,
        [(None, turn, *message) for message in messages] + [(1, 0, "user", "alone")],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts_df = format_chats(turns_df, block_turns=10).checkpoint()
    hot_key_parts = parts_df.where("conv_id IS NULL").orderBy("part").collect()
    assert [len(row.segments) for row in hot_key_parts] == [30] * 100 + [15]
    positions = [segment.position for row in hot_key_parts for segment in row.segments]
    assert positions == list(range(3 * len(messages)))
    actual = parse_formatted_chats(parts_df)
    assert actual[None][0] == sorted(messages) and actual[1][0] == [("user", "alone")]


def test_sparse_turn_numbers_produce_a_single_part(spark):
    rows = [(1, n * 10**12, ("user", "assistant")[n % 2], "text") for n in range(-4, 4)]
    (part,) = format_chats(create_turns_df(spark, rows)).collect()
    assert (part.part, part.n_parts, part.complete) == (0, 1, True)
