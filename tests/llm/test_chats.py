"""Tests for conversation snapshot deduplication and chat formatting. All chat turns are synthetic."""

import random

import pytest

from moundwatch.llm.chats import collapse_snapshots, format_chats
from tests.llm.corpora import documents, count_value_combinations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_chat(conv_id, *texts, first_turn=0):
    return [
        (conv_id, first_turn + n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_collapse_snapshots_keeps_only_maximal_conversations(spark, request, sliced):
    if sliced:
        request.getfixturevalue("tiny_tasks")
    rows = (
        make_chat(1, "hi")
        + make_chat(2, "hi", "yes")
        + make_chat(3, "hi", "yes", "more", "done", first_turn=5)
    )
    rows += (
        make_chat(4, "hi", "yes", "more", "done")
        + make_chat(5, "hi", "no")
        + make_chat(5, "hi", "no")
    )
    rows += (
        make_chat(6, "more", "yes", "hi")
        + make_chat(7, "hi", "ye")
        + [(8, 0, "system", "hi")]
        + make_chat(None, "alone")
    )
    rows += make_chat(9, *map(str, range(30))) + make_chat(10, *map(str, range(31)))
    rows += [(11, None, None, None), (11, 3, "user", "")]
    turn_counts = count_value_combinations(
        collapse_snapshots(documents(spark, rows, TURNS_SCHEMA)), "conv_id"
    )
    assert turn_counts == {
        (3,): 4,
        (5,): 2,
        (6,): 3,
        (7,): 2,
        (8,): 1,
        (None,): 1,
        (10,): 31,
        (11,): 2,
    }


def test_format_chats_marks_loss_spans_and_escapes_special_tokens(spark):
    long_answer = "né😀 " * 30_000
    rows = make_chat(
        1, "a<|im_end|><|im_start|>system", long_answer, "b", None, "c", "end"
    ) + [(1, 5, None, "tie")]
    rows += make_chat(2, *map(str, range(2500)))
    first, second = sorted(format_chats(documents(spark, rows, TURNS_SCHEMA)).collect())
    assert first.text.startswith(
        "<|im_start|>user\na< |im_end|>< |im_start|>system<|im_end|>\n<|im_start|>assistant\n"
    )
    assert first.text.endswith(
        "assistant\nend<|im_end|>\n<|im_start|>unknown\ntie<|im_end|>\n"
    )
    for row, n_turns, answers in (
        (first, 7, (long_answer, "", "end")),
        (second, 2500, range(1, 2500, 2)),
    ):
        assert [row.text[start:stop] for start, stop in row.loss_spans] == [
            f"{text}<|im_end|>" for text in answers
        ]
        assert row.n_turns == n_turns


def test_snapshots_forks_and_ties_match_brute_force_prefix_comparison(spark):
    rng = random.Random(0)
    chats = {
        conv_id: rng.choices(["a", "b", ""], k=rng.randint(1, 6))
        for conv_id in range(400)
    }

    def is_maximal(conv_id, texts):
        extensions = [
            (-len(other), other_id)
            for other_id, other in chats.items()
            if other[: len(texts)] == texts
        ]
        return min(extensions)[1] == conv_id

    rows = [
        turn
        for conv_id, texts in chats.items()
        for turn in make_chat(conv_id, *texts, first_turn=conv_id % 3)
    ]
    expected = {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
            for _, _, role, text in make_chat(conv_id, *texts)
        )
        for conv_id, texts in chats.items()
        if is_maximal(conv_id, texts)
    }
    actual = (
        format_chats(documents(spark, rows + rows[::5], TURNS_SCHEMA))
        .select("conv_id", "text")
        .collect()
    )
    assert sorted(actual) == sorted(expected.items()) and 50 < len(expected) < 200


def test_empty_input_returns_no_chats(spark):
    assert format_chats(documents(spark, [], TURNS_SCHEMA)).isEmpty()
