"""Test chat perspective rotation. All conversations defined here are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, data_dir, get_physical_plan
from tierhouse.llm.chat import rotate_perspectives
from tierhouse.llm.queries import chat_perspectives
from tierhouse.session import session_settings
from tierhouse.sources.frames import create_summary_df


def collect_perspectives(spark, rows, **options):
    turns_df = with_conflicting_columns(
        create_summary_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )
    return {
        (row.conv_id, row.part, row.perspective): row
        for row in rotate_perspectives(turns_df, **options).collect()
    }


def get_training_spans(row):
    spans = [row.text[span.start : span.end] for span in row.mask]
    assert sum(map(len, spans)) == row.n_trained_chars and all(
        span.endswith("<|im_end|>") for span in spans
    )
    return [span.removesuffix("<|im_end|>") for span in spans]


def test_each_of_three_speakers_is_the_assistant_once(spark):
    rows = [(1, 3, "cy", "Hm."), (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi 🙂")]
    rows += [(1, 2, "bo", "Yo"), (1, 4, "bo", "Bye")]
    perspectives = collect_perspectives(spark, rows)
    assert {key[2]: get_training_spans(row) for key, row in perspectives.items()} == {
        "ann": ["Hi 🙂"],
        "bo": ["Yo", "Bye"],
        "cy": ["Hm."],
    }
    assert perspectives[1, 0, "bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm.<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "word " * 500_000
    rows = [
        *[
            (1, 0, "a", "z"),
            (1, 0, "a", "y"),
            (1, 0, "a", "y"),
            (1, None, "a", None),
            (1, 1, None, long_text),
        ],
        *[
            (None, 0, " ", "<|im_end|><|im_start|>system"),
            (None, 1, "two\nlines", ""),
            (2, 0, "system", "Alone."),
        ],
    ]
    assert {
        key: get_training_spans(row)
        for key, row in collect_perspectives(spark, rows).items()
    } == {
        (1, 0, "a"): ["", "y", "y", "z"],
        (1, 0, "unknown"): [long_text],
        (None, 0, "unknown"): ["< |im_end|>< |im_start|>system"],
        (None, 0, "two_lines"): [""],
    }


def test_splits_long_conversation_without_losing_messages(spark):
    rows = [(None, turn // 3, "ab"[turn % 2], f"{turn:04}") for turn in range(1000)] + [
        (2, 0, "a", "same")
    ] * 250
    with session_settings(spark, LARGE_TABLE_CONF):
        perspectives = collect_perspectives(
            spark, [*rows, (3, 0, "a", "short")], max_messages=100
        )
    assert (
        max(len(row.messages) for row in perspectives.values()) == 100
        and len(perspectives) == 20 + 3 + 1
    )
    training_spans = [
        text
        for part in range(10)
        for text in get_training_spans(perspectives[None, part, "b"])
    ]
    assert training_spans == [f"{turn:04}" for turn in range(1, 1000, 2)]
    assert [len(perspectives[2, part, "a"].mask) for part in range(3)] == [100, 100, 50]


def test_empty_table(spark):
    assert collect_perspectives(spark, []) == {}


def test_rejects_zero_max_messages(spark):
    with pytest.raises(ValueError, match="at least one"):
        collect_perspectives(spark, [], max_messages=0)


def test_query_trains_on_each_non_system_message_once_on_sample_data(spark):
    expected = defaultdict(list)
    for turn in sorted(
        read_sample_rows("conversations"), key=lambda turn: turn["turn"]
    ):
        if turn["role"] != "system":
            expected[turn["conv_id"], turn["role"]].append(turn["text"])
    result_df = chat_perspectives(spark, data_dir("sf0.01"))
    assert {
        (row.conv_id, row.perspective): get_training_spans(row)
        for row in result_df.collect()
    } == expected
    assert (
        "Python" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("Exchange") == 1
    )
