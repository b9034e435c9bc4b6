"""Tests for chat formatting and parsing. All turns, including the adversarial ones, are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cartwake.llm.chat import (
    compute_chat_digests,
    format_chats,
    extract_masked_text,
    parse_turns,
)
from cartwake.llm.queries import read_input
from tests.helpers import get_executed_plan, create_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import generate_prose, table, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(ordered_rows):
    expected = []
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = sha256(transcript).hexdigest(), sha256(loss_text.encode()).hexdigest()
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return sort_rows(expected)


def test_merges_consecutive_same_role_turns_and_masks_only_their_text(spark):
    rows = [(1, 7, "assistant", "b<|"), (1, 0, "user", "é🧬"), (1, 2, "assistant", "a")]
    chat = format_chats(create_df(spark, TURNS_SCHEMA, rows)).first()
    assert (
        chat.text
        == "<|im_start|>user\né🧬<|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
    )
    assert chat.n_messages == 2 and [
        chat.text[start:end] for start, end in chat.loss_spans
    ] == ["a", "b<\\|"]


def test_text_and_role_cannot_inject_special_tokens(spark):
    rng = random.Random(0)
    fragments = [
        *"<|\\>\n a🧬",
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|im_break|>",
        "im_end|>",
        "assistant\n",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(chats)
        for turn_index, turn in enumerate(turns)
    ]
    text_col = F.col("text")
    formatted_df = format_chats(create_df(spark, TURNS_SCHEMA, rows)).orderBy("conv_id")
    assert formatted_df.select(
        parse_turns(text_col), extract_masked_text(text_col, F.col("loss_spans"))
    ).collect() == [
        (turns, "".join(text for role, text in turns if role == "assistant"))
        for turns in chats
    ]


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [
        (None, 0, "user", "no conversation"),
        (1, -5, "system", None),
        (1, 0, None, "no role"),
        (1, 1, "assistant", "tie a"),
        (1, 1, "assistant", "tie b"),
        (1, 1, "assistant", "tie b"),
        (1, 1, "user", ""),
        (1, 2, "assistant", generate_prose(1, 100_000)),
        (1, None, "assistant", "no number"),
    ]
    turns = with_clashing_columns(
        create_df(spark, TURNS_SCHEMA, rows[::-1]), "part", "messages"
    )
    assert collect_sorted_rows(
        compute_chat_digests(format_chats(turns)), *DIGEST_COLUMNS
    ) == expected_digests(rows)
    assert (
        compute_chat_digests(format_chats(create_df(spark, TURNS_SCHEMA, []))).collect()
        == []
    )


@pytest.mark.usefixtures("as_if_huge")
def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [
        (1, turn, "user" if turn % 5 < 2 else "assistant", f"turn {turn}")
        for turn in range(5000)
    ]
    rows += [(2, 0, "user", "short"), (3, 10**15, "assistant", "numbered by the clock")]
    chats = format_chats(create_df(spark, TURNS_SCHEMA, rows))
    part_sizes = (
        chats.where("conv_id = 1")
        .select(F.size(parse_turns(F.col("text"))), F.spark_partition_id())
        .collect()
    )
    assert (
        max(size for size, _ in part_sizes) == 256
        and len({partition_id for _, partition_id in part_sizes}) > 4
    )
    assert collect_sorted_rows(
        compute_chat_digests(chats), *DIGEST_COLUMNS
    ) == expected_digests(rows)


@pytest.mark.usefixtures("as_if_huge")
def test_parts_stay_bounded_with_skewed_turn_numbers(spark):
    rows = [(None, turn, "user", f"lost {i:03}") for turn in (0, 1) for i in range(300)]
    rows += [
        (1, 0, "system", "first"),
        *[(1, 1, "assistant", "again")] * 1000,
        (1, 900, "user", "last"),
    ]
    rows += [(2, None, "assistant", f"unnumbered {i:03}") for i in range(257)]
    rows += [(3, 0, "user", "few"), (3, 600, "assistant", "and far apart")]
    chats = format_chats(create_df(spark, TURNS_SCHEMA, rows[::-1]))
    part_sizes = {None: [256, 256, 88], 1: [256, 256, 256, 234], 2: [256, 1]}
    expected = [
        (conv_id, *part)
        for conv_id, parts in part_sizes.items()
        for part in enumerate(parts)
    ]
    actual = collect_sorted_rows(
        chats, "conv_id", "part", F.size(parse_turns(F.col("text")))
    )
    assert actual == sort_rows([*expected, (3, 0, 1), (3, 2, 1)])
    assert collect_sorted_rows(
        compute_chat_digests(chats), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    digests = compute_chat_digests(
        format_chats(read_input(spark, sample_dir, "conversations"))
    )
    rows = sorted(tuple(row.values()) for row in table(sample_dir, "conversations"))
    assert collect_sorted_rows(digests, *DIGEST_COLUMNS) == expected_digests(rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(digests))
