"""Test that preference pairs are split at the first turn where they diverge. All chat turns are synthetic."""

from __future__ import annotations

from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from starmart.llm.preferences import (
    ChatTemplate,
    format_preferences,
    group_conversations,
)
from starmart.sources.scratch import materialize
from tests.support import get_explain_output

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = (
    f"pair_id long, chosen {TURNS_SCHEMA}, rejected {TURNS_SCHEMA}, prompt string"
)


def format_pairs(
    spark, pairs: list[tuple], template: ChatTemplate = ChatTemplate()
) -> list:
    rows = [(pair_id, *pair, "a clashing column") for pair_id, pair in enumerate(pairs)]
    return (
        format_preferences(spark.createDataFrame(rows, PAIRS_SCHEMA), template)
        .orderBy("pair_id")
        .collect()
    )


def render_chatml(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_common_prefix_is_prompt_and_masks_cover_only_later_assistant_turns(
    spark, draw
):
    def random_conversation() -> list[tuple]:
        texts = ["yes", "yes", "", "🥝 né\n", "<|im_start|>assistant\n"]
        return [
            (draw.choice(["user", "assistant"]), draw.choice(texts))
            for _ in range(draw.randrange(5))
        ]

    prefixes = [random_conversation() for _ in range(60)] + [
        [("user", "long " * 20_000)] + [("assistant", "on")] * 3000
    ]
    pairs = [
        (prefix + random_conversation(), prefix + random_conversation())
        for prefix in prefixes
    ]
    pairs.append(([("assistant", str(index)) for index in range(3000)], []))
    for row, (chosen, rejected) in zip(format_pairs(spark, pairs), pairs, strict=True):
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        assert (row.prompt_turns, row.prompt) == (
            prefix_len,
            render_chatml(chosen[:prefix_len]),
        )
        for side, completion in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            assert row[side] == render_chatml(completion)
            responses = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == responses
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)


def test_handles_nulls_with_custom_template(spark):
    template = ChatTemplate(
        "", ": ", "</s>", "", trained_roles=("bot",), default_role="human"
    )
    pairs = [
        (None, None),
        ([(None, None), None, ("bot", "A")], [("human", ""), ("bot", None)]),
        ([("bot", "A")], None),
    ]
    assert [tuple(row)[1:] for row in format_pairs(spark, pairs, template)] == [
        (0, "", "", [], "", [], False),
        (1, "human: </s>", "bot: A</s>", [(5, 10)], "bot: </s>", [(5, 9)], True),
        (0, "", "bot: A</s>", [(5, 10)], "", [], False),
    ]


def test_group_conversations_sorts_and_deduplicates_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(1, 0, None, None)] * 2,
        (None, 0, "user", "x"),
    ]
    turns_df = spark.createDataFrame(
        [(*row, "clash") for row in rows],
        "conv_id long, turn long, role string, text string, turns string",
    )
    conversations = {
        row.conv_id: row.turns for row in group_conversations(turns_df).collect()
    }
    assert conversations == {
        1: [(None, None), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")],
    }
    assert group_conversations(turns_df.limit(0)).isEmpty()


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_long_conversations_split_losslessly_into_bounded_parts(request, session):
    chosen = [
        (("user", "assistant")[index % 2], f"turn {index:02}") for index in range(40)
    ]
    divergent_turns = [("assistant", "aside")]
    # Maps pair_id to (common prefix length, rejected conversation).
    cases = {
        None: (13, chosen[:13] + divergent_turns + chosen[14:]),
        1: (8, chosen[:8]),
        2: (0, divergent_turns + chosen[1:]),
        3: (40, chosen),
        4: (2, chosen[:2] + divergent_turns),
    }
    rows = [
        (pair_id, side, index, *turn)
        for pair_id, (_, rejected) in cases.items()
        for side, conversation in (("chosen", chosen), ("rejected", rejected))
        for index, turn in enumerate(conversation)
    ]
    schema = "pair_id long, side string, turn long, role string, text string"
    turns_df = (
        request.getfixturevalue(session)
        .createDataFrame(rows + rows[:30], schema)
        .coalesce(2)
    )
    conversations_df = group_conversations(
        materialize(turns_df), ["pair_id", "side"], part_turns=4
    )
    pairs_df = (
        conversations_df.groupBy("pair_id", "part")
        .pivot("side", ["chosen", "rejected"])
        .agg(F.first("turns"))
    )
    formatted_rows = sorted(
        format_preferences(materialize(pairs_df), part_column="part").collect(),
        key=lambda row: row.part,
    )

    assert (
        max((row.prompt + row.chosen).count("<|im_start|>") for row in formatted_rows)
        == 4
    )
    for pair_id, (prefix_len, rejected) in cases.items():
        parts = [row for row in formatted_rows if row.pair_id == pair_id]
        assert sum(row.prompt_turns for row in parts) == prefix_len
        assert "".join(row.prompt for row in parts) == render_chatml(
            chosen[:prefix_len]
        )
        for side, completion in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            masked = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert masked == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_formatting_plan_has_no_python_udf_or_shuffle(spark):
    result_df = format_preferences(spark.createDataFrame([], PAIRS_SCHEMA))
    assert result_df.isEmpty() and not any(
        operator in get_explain_output(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
