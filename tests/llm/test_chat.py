"""Tests for chat template formatting and parsing. All chat turns are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stockwright.llm.chat import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    ChatTemplate,
    RoleFormat,
    format_conversations,
    format_turns,
    parse_turns,
)
from tests.llm.samples import get_query_plan, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
TAGGED_TEMPLATE = ChatTemplate(
    roles={
        "user": RoleFormat("<|start|>user\n", "<|end|>\n", (START_STATE, "assistant")),
        "assistant": RoleFormat(
            "<|start|>assistant\n",
            "<|end|>\n",
            ("user",),
            text_loss=True,
            closing_loss=True,
        ),
    },
    controls=("<|start|>", "<|end|>", "<|name|>"),
    stranger=("<|name|>", "<|start|>", "<|end|>\n"),
)


def test_segments_and_loss_flags_follow_the_template(spark):
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, 2, "assistant", "a\\b </s>"), (1, 1, "user", "[INST]?")],
    )
    chat = format_conversations(turns).first()
    assert chat.text == "<s>[INST][\\INST]?[/INST][REPLY]a\\\\b <\\/s></s>"
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "a\\\\b <\\/s>"
    ]
    tagged_chat = format_conversations(turns, TAGGED_TEMPLATE).first()
    assert (
        tagged_chat.text
        == "<|start|>user\n[INST]?<|end|>\n<|start|>assistant\na\\\\b </s><|end|>\n"
    )
    assert [segment.loss for segment in tagged_chat.segments] == [False] * 4 + [
        True
    ] * 2


def test_state_machine_reports_first_out_of_order_turn(spark):
    expected = {
        "ua": (True, None, True),
        "suau": (True, None, False),
        "uatta": (True, None, True),
        "au": (False, 0, False),
        "uaa": (False, 2, True),
        "usuu": (False, 1, False),
        "uxa": (False, 1, True),
    }
    rows = [
        (conv_id, 10 * turn, ROLES[r], "")
        for conv_id, roles in enumerate(expected)
        for turn, r in enumerate(roles)
    ]
    chats = sorted(
        format_conversations(table(spark, TURNS_SCHEMA, rows[::-1])).collect()
    )
    assert [
        (chat.valid, chat.first_violation, chat.complete) for chat in chats
    ] == list(expected.values())


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:3] for control in template.controls),
        "\\",
        "\\\\",
        "\n",
        "$1",
        "😀",
        "x",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            rng.randrange(60),
            rng.choice([None, -5000, 0, 1, 1, 2, 2**40]),
            role,
            rng.choice([None, make_adversarial_text()]),
        )
        for role in rng.choices(
            [
                *ROLES.values(),
                "user",
                "assistant",
                None,
                make_adversarial_text(),
                make_adversarial_text(),
            ],
            k=400,
        )
    ]
    rows += [*rows[:20], (99, 0, "user", "[INST]\\" * 200_000)]
    expected = {}
    for conv_id, *_, role, text in sorted(
        (c, t is None, t or 0, r or "", x or "") for c, t, r, x in rows
    ):
        expected.setdefault(conv_id, []).append((role, text))
    turns = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "lost")]),
        "part",
        "segments",
        "position",
    )
    chats = format_conversations(turns, template).select(
        "conv_id", parse_turns(F.col("text"), template)
    )
    assert dict(chats.collect()) == expected


def test_long_conversation_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    # Turn 4096 starts a new chunk and violates the role order, which is only detectable with the previous chunk's state.
    role_expr = "if(id % 2 = 1 OR id = 4096, 'assistant', 'user') AS role"
    turns = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    rows = format_turns(turns).withColumn("task", F.spark_partition_id()).collect()
    assert all(row.segments[1].text == str(row.position) for row in rows)
    assert sorted(row.position for row in rows if not row.in_order) == [4096, 4097]
    assert [row.position for row in rows if row.segments[0].text.startswith("<s>")] == [
        0
    ]
    assert len({row.task for row in rows}) > 3


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(
    spark, data_dir, capsys
):
    turns = spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet")
    assert not re.search(
        "Python|Pandas|Arrow|RDD", get_query_plan(format_conversations(turns), capsys)
    )
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ("<|start|>", "<|end|>", "<|name|>", "|x")},
        {"stranger": ("name", "<|start|>", "<|end|>")},
        {"stranger": ("<|start|>", "<|name|>", "<|end|>")},
        {"roles": {"user": RoleFormat("<|start|>", "<|end|>", after=("nobody",))}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(TAGGED_TEMPLATE, **change)
