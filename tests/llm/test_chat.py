"""Tests for chat formatting. All conversations are synthetic, including those that imitate control strings."""

from dataclasses import replace
from itertools import product

import duckdb
import pytest

from stageflow.cli import main
from stageflow.llm import sql
from stageflow.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    build_chat_segments,
    parse_rendered_conversations,
    render_conversations,
)
from stageflow.llm.jobs import JOBS, conversation_digests
from tests.llm.corpus import create_df_with_colliding_columns
from tests.support.tables import assert_matches_sql, collect_sorted_rows

TAGGED_TEMPLATE = ChatTemplate(
    control_strings=("<|turn|>", "<|role|>", "<|end|>"),
    roles={
        "user": Role("<|turn|>user\n", "<|end|>\n", follows=(None, "assistant")),
        "assistant": Role(
            "<|turn|>assistant\n", "<|end|>\n", follows=("user",), loss=True
        ),
    },
    unlisted=("<|role|>", "<|turn|>\n", "<|end|>\n"),
)
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def create_turns_df(spark, rows):
    return create_df_with_colliding_columns(
        spark, "conv_id long, turn long, role string, text string", rows
    )


def test_segments_include_markers_and_only_assistant_turns_have_loss(spark):
    turns = create_turns_df(
        spark, [(1, 5, "assistant", "No </s>"), (1, 2, "user", "C:\\dir [INST]")]
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            build_chat_segments(turns), "place", "segment", "text", "loss"
        )
    ] == [
        *[("<s>[INST]", False), ("C:\\dir [\\INST]", False), ("[/INST]", False)],
        *[("[ANSWER]", False), ("No <\\/s>", True), ("</s>", False)],
    ]
    rendered = render_conversations(
        build_chat_segments(turns, replace(INSTRUCT, closing_loss=True))
    ).first()
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == [
        "No <\\/s>",
        "</s>",
    ]


@pytest.mark.parametrize("block_turns", [1, 2, 1024])
def test_state_machine_validates_role_order_across_blocks(spark, block_turns):
    cases = {
        "suaua": (True, True),
        "uau": (True, False),
        "uatta": (True, True),
        "aua": (False, True),
        "uaa": (False, True),
        "uasua": (False, True),
        "uax": (False, False),
    }
    rows = [
        (conv_id, 3 * i, ROLES[role], "hi")
        for conv_id, roles in enumerate(cases)
        for i, role in enumerate(roles)
    ]
    rendered = render_conversations(
        build_chat_segments(create_turns_df(spark, rows), block_turns=3 * block_turns)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parse_rendered_conversations(rendered), "conv_id", "in_order", "complete"
        )
    ] == list(cases.values())
    assert sum(
        text.count("<s>") for (text,) in collect_sorted_rows(rendered, "text")
    ) == len(cases)


@pytest.mark.parametrize("template", [INSTRUCT, TAGGED_TEMPLATE])
def test_arbitrary_text_round_trips_without_injecting_turns(spark, template):
    fragments = [
        "",
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "[/INST]",
        "<\\/s>",
        "[ANSWER]",
        "<|end|>\n",
        "|end|>",
        "$1🙂\n",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    turns = [
        (("user", "assistant", text)[i % 3], text)
        for i, text in enumerate(texts * 2 + texts[1:])
    ]
    segments = build_chat_segments(
        create_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)]),
        template,
    )
    parts = collect_sorted_rows(
        render_conversations(segments, part_turns=100), "part", "text"
    )
    assert list(template.parse("".join(text for _, text in parts))) == turns
    contents = [
        text for (text,) in collect_sorted_rows(segments.filter("segment = 1"), "text")
    ]
    assert not any(
        control in text for text in contents for control in template.control_strings
    )


def test_sample_conversations_round_trip(spark, corpus, corpus_dir):
    digests = conversation_digests(
        spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    )
    assert_matches_sql(
        digests.select(digests.columns[:5]), corpus, sql.CONVERSATION_DIGESTS
    )


def test_cli_writes_every_conversation(spark, corpus, corpus_dir, tmp_path):
    main(["formatted_conversations", corpus_dir, "--output", f"{tmp_path}/chats"], JOBS)
    expected = corpus.sql(
        "SELECT DISTINCT conv_id FROM conversations ORDER BY conv_id"
    ).fetchall()
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/chats").filter("text LIKE '<s>%'"),
            "conv_id",
        )
        == expected
    )


EDGE_CASE_TURNS = [
    *[
        (1, None, "assistant", "last"),
        (1, 0, None, "who"),
        (1, 1, "assistant", None),
        (1, -4, "user", ""),
    ],
    *[
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, 0, "assistant", "c"),
    ],
    *[
        (None, 0, "user", "é" * 300_000),
        (None, 2**62, "assistant", "</s>"),
        (3, None, None, None),
    ],
    *[(4, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(5000)],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_edge_case_conversations_round_trip(spark, unhelpful_session, rows):
    turns = create_turns_df(spark, rows)
    connection = duckdb.connect()
    connection.register("conversations", turns.toArrow())
    digests = conversation_digests(turns)
    assert_matches_sql(
        digests.select(digests.columns[:5]), connection, sql.CONVERSATION_DIGESTS
    )


@pytest.mark.parametrize(
    "change",
    [
        {"control_strings": ("<<",)},
        {"unlisted": ("name:", "<|end|>", "<|end|>")},
        {"unlisted": ("<|turn|>",) * 3},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(TAGGED_TEMPLATE, **change)
