"""Test that formatted conversations parse back to their original turns. All turns here are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen.llm.chat import (
    TURN_BYTES,
    format_conversations,
    parse_turns,
    compute_conversation_digests,
)
from silverscreen.session import using_settings
from tests.comparing import sorted_tuples
from tests.llm.building import EDGE_CASE_TEXTS, sha256, table

DIGESTS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def turns(spark, rows: list[tuple]) -> DataFrame:
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[:2]):
        conversations[conv_id].append((role, text or ""))

    def compute_digests(conv_turns: list[tuple]) -> tuple:
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        return (
            len(conv_turns),
            sha256("".join(f"{role}\n{text}\n" for role, text in conv_turns)),
            len(loss_text),
            sha256(loss_text),
        )

    return [
        (conv_id, *compute_digests(conv_turns))
        for conv_id, conv_turns in conversations.items()
    ]


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "😀"),
        (1, 0, "user", "a"),
        (1, 1, "user", "b"),
        (1, 2, "assistant", "x<more>y & <z>"),
    ]
    formatted_row = format_conversations(turns(spark, rows)).first()
    expected = "<turn>user<text>a<more>b</turn>\n<turn>assistant<text>x&lt;more>y & <z><more>😀</turn>\n"
    assert formatted_row["text"] == expected
    assert [expected[start:end] for start, end in formatted_row["loss_spans"]] == [
        "x&lt;more>y & <z>",
        "😀",
    ]


@pytest.mark.parametrize("max_turns", [3, 2048])
def test_adversarial_texts_and_long_conversations_round_trip(spark, max_turns):
    rng = random.Random(5)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<more>",
        "&lt;",
        "&amp;",
        "&",
        "<",
        "lt;",
        "turn>",
        "\\",
        "﻿",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(900)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", "<text>\n"]
    rows = [
        (max(rng.randrange(-30, 60), 0), i, rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        turns(spark, rng.sample(rows, len(rows))), max_turns=max_turns
    )
    assert sorted_tuples(
        compute_conversation_digests(formatted_df), *DIGESTS
    ) == expected_digests(rows)


def test_splits_long_conversation_into_equal_chunks(spark):
    formatted_df = format_conversations(
        turns(spark, [(1, i, "user", "hi") for i in range(100)]), max_turns=25
    )
    assert sorted_tuples(
        formatted_df.select("piece", F.size(parse_turns(F.col("text"))))
    ) == [(i, 25) for i in range(4)]


@pytest.mark.parametrize(
    "rows",
    [
        [(1, i if i else -(2**62), "user", f"hi {i}") for i in range(5000)],
        [(None, None, "user", f"hi {i:04}") for i in range(5000)],
        [(1, 7, "user", "hi")] * 5000,
    ],
    ids=["outlying number", "no id and no numbers", "one row repeated"],
)
def test_chunk_sizes_are_equal_regardless_of_turn_numbering(spark, rows):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_conversations(turns(spark, rows), max_turns=1000)
        chunks = sorted(
            formatted_df.select("piece", parse_turns(F.col("text"))["text"]).collect()
        )
    assert [(chunk_index, len(texts)) for chunk_index, texts in chunks] == [
        (i, 1000) for i in range(5)
    ]
    assert [text for _, texts in chunks for text in texts] == [row[3] for row in rows]


def test_long_turns_reduce_turns_per_chunk(spark):
    rows = [(1, i, "user", "x" * 5 * TURN_BYTES) for i in range(6)]
    formatted_df = format_conversations(turns(spark, rows), max_turns=10)
    assert sorted_tuples(
        formatted_df.select("piece", F.size(parse_turns(F.col("text"))))
    ) == [(i, 2) for i in range(3)]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    extra_columns = dict.fromkeys(
        ["piece", "turns", "parts", "is_whole", "loss_spans", "first"], F.lit("?")
    )
    formatted_df = format_conversations(turns(spark, rows).withColumns(extra_columns))
    expected_turns = [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert formatted_df.select("conv_id", parse_turns(F.col("text"))).collect() == [
        (None, expected_turns)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(turns(spark, []))
    ).isEmpty()
