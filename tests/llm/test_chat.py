"""Round-trip tests for chat formatting. All turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shiftbook.llm import chat
from shiftbook.llm.chat import audit_chats, format_chats
from tests.comparing import assert_rows, spark_settings
from tests.llm.made_up import get_executed_plan, make_df, with_conflicting_columns

ADVERSARIAL_FRAGMENTS = [
    chat.ROLE,
    chat.TEXT,
    chat.MORE,
    chat.END,
    *"<|>\\\n😀a",
    "<\\|",
    "$1",
    "</turn>",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), hashes[0], len(assistant_text), hashes[1])
        )
    return expected


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        ("user", "Hi"),
        ("user", "a<b <|end|>"),
        ("assistant", "😀"),
        ("assistant", "Yes"),
    ]
    [row] = format_chats(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    ).collect()
    assert row.text == (
        "<|role|>user<|text|>Hi<|more|>a<b <\\|end|><|end|>\n"
        "<|role|>assistant<|text|>😀<|more|>Yes<|end|>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "😀",
        "Yes",
    ]


@pytest.mark.parametrize("part_turns", [512, 3])
def test_adversarial_and_edge_case_turns_round_trip(spark, part_turns):
    rng = random.Random(0)

    def random_text() -> str | None:
        return rng.choice(
            [
                None,
                *["".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))] * 9,
            ]
        )

    rows = [
        (
            rng.choice([None, *range(-3, 40)]),
            rng.choice([None, 2**63 - 1, *range(-2, 30)]),
            rng.choice(["user", "assistant", "assistant", random_text()]),
            random_text(),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", "<" + "\\" * 300_000 + "|"),
        (51, None, None, None),
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        audit_df = audit_chats(
            format_chats(make_turns_df(spark, rows), part_turns=part_turns)
        )
    assert_rows(audit_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_splits_only_long_conversations(spark):
    long_chat = [(1, 7, "user", str(n % 50)) for n in range(2000)] + [
        (1, 2**62, "user", "last")
    ]
    formatted_df = format_chats(
        make_turns_df(spark, [*long_chat, (2, 0, "user", ""), (2, 10**9, "user", "")])
    )
    sizes_df = formatted_df.select(
        "conv_id", "part", F.size(chat.parse_turns(formatted_df.text))
    )
    assert_rows(
        sizes_df, [(1, 0, 512), (1, 1, 512), (1, 2, 512), (1, 3, 465), (2, 0, 2)]
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows(audit_chats(format_chats(make_turns_df(spark, []))), [])


def test_sample_data_round_trips_without_python_udfs(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    audit_df = audit_chats(format_chats(turns_df))
    assert_rows(
        audit_df.drop("formatted_chars"), compute_expected_digests(turns_df.collect())
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(audit_df))
