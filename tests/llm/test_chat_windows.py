"""Tests for chat window formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyport.llm import tables
from tallyport.llm.chat_windows import WindowBudget, format_windows, parse_windows
from tallyport.llm.queries import conversation_digests
from tests.comparison import assert_same_rows, collect_tuples
from tests.plans import assert_scalable, get_query_plan, written_frames

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = (
        hashlib.sha256(transcript).hexdigest(),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_later_window_repeats_system_turn_and_history_outside_loss_spans(spark):
    # Each turn is 10 tokens, including the role and template.
    turns = [("system", "S", 5), *[("user", "Q", 6), ("assistant", "A", 4)] * 2]
    rows = [
        (1, i, role, f"{text}{i}", tokens)
        for i, (role, text, tokens) in enumerate(turns)
    ]
    budget = WindowBudget(max_tokens=40, history_turns=2)
    windows = format_windows(
        spark.createDataFrame(rows, f"{TURNS_SCHEMA}, tokens int"), budget, "tokens"
    )

    first, second = windows.orderBy("first_turn").collect()
    formatted_turns = [
        f"<turn>{role}<said>{text}</turn>\n" for _, _, role, text, _ in rows
    ]
    assert first[1:5] == (0, "".join(formatted_turns[:4]), 40, 0)
    assert second[1:5] == (4, formatted_turns[0] + "".join(formatted_turns[2:]), 40, 3)
    loss_texts = [
        [row.text[start:end] for start, end in row.loss_spans]
        for row in (first, second)
    ]
    assert loss_texts == [["A2"], ["A4"]]


@pytest.mark.parametrize("stretch_turns", [7, 256])
def test_windows_respect_token_budget_and_cover_each_turn_once(spark, stretch_turns):
    rng = random.Random(9)
    fragments = ["<turn>", "</turn>\n", "<said>", "<", "\\", "turn>", "😀", " w"]
    conversations = {
        conv_id: [
            (role, "".join(rng.choices(fragments, k=rng.choice([0, 3, 6, 9, 60]))))
            for role in rng.choices(
                ["system", "user", "assistant", "<said>\n"], k=length
            )
        ]
        for conv_id, length in enumerate([1, 2, 7, 8, 14, 15, 60] * 6)
    }
    rows = [
        (conv_id, 1000 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    budget = WindowBudget(
        90, history_turns=2, history_tokens=35, stretch_turns=stretch_turns
    )
    rng.shuffle(rows)
    windows = parse_windows(
        format_windows(spark.createDataFrame(rows, TURNS_SCHEMA), budget)
    )

    seen_turns = {conv_id: [] for conv_id in conversations}
    for window in windows.orderBy("first_turn").collect():
        turns, prior_turns = conversations[window.conv_id], seen_turns[window.conv_id]
        has_system = turns[0][0] == "system"
        assert window.first_turn == len(prior_turns)
        assert window.n_tokens <= 90 or len(window.new_turns) <= 1 + (
            has_system and not prior_turns
        )
        assert (has_system and bool(prior_turns)) <= window.n_repeated <= has_system + 2
        assert window.text.startswith("<turn>system<said>") or not has_system
        assistant_texts = [
            text for role, text in window.new_turns if role == "assistant"
        ]
        assert window.loss_text == "".join(assistant_texts)
        prior_turns += map(tuple, window.new_turns)
    assert seen_turns == conversations


def test_history_carries_across_segment_boundaries(spark):
    turns_df = spark.createDataFrame([(1, 0, "user", "same")] * 9, TURNS_SCHEMA)
    windows = format_windows(turns_df, WindowBudget(stretch_turns=4))
    assert_same_rows(
        windows.select("first_turn", "n_repeated"), [(0, 0), (4, 2), (8, 2)]
    )


def test_multi_segment_conversation_round_trips(spark):
    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(700)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [(2, 0, *turns[1])]
    actual = collect_tuples(
        conversation_digests(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        [row[:5] for row in actual],
        [compute_expected_digests(1, turns), compute_expected_digests(2, turns[1:2])],
    )


def test_handles_nulls_ties_duplicates_long_turns_and_column_collisions(spark):
    long_text = "word " * 300_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 1, "user", "b"),
            (1, 1, "user", "a"),
            (1, 0, None, None),
        ],
        *[(None, 0, "assistant", "twice")] * 2,
        *[(2, 0, "user", "<" + "\\" * 50_000), (2, 1, "assistant", long_text)],
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"stretch": F.lit(1), "start": F.lit(1)}
    )
    assert_same_rows(
        [row[:5] for row in collect_tuples(conversation_digests(turns_df))],
        [
            compute_expected_digests(
                1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
            ),
            compute_expected_digests(None, [("assistant", "twice")] * 2),
            compute_expected_digests(2, [row[2:] for row in rows[-2:]]),
        ],
    )
    assert conversation_digests(turns_df.limit(0)).isEmpty()


def test_formatting_avoids_python_udfs_and_shuffles_typical_conversations_once(
    spark, small_dir
):
    turns_df = tables.conversations(spark, small_dir)
    with written_frames() as intermediate_dfs:
        windows = format_windows(turns_df, WindowBudget(stretch_turns=4))
    assert_scalable([*intermediate_dfs, windows])
    assert (
        get_query_plan(conversation_digests(turns_df), "simple").count(
            "Exchange hashpartitioning"
        )
        == 1
    )
