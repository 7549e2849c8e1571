"""Test that chat formatting round-trips losslessly. All turns are synthetic test data."""

from random import Random

import pytest
from pyspark.sql.functions import col

from nextshelf.llm.chat import format_chats, extract_loss_text, parse_turns
from nextshelf.operators import windows
from tests.llm.texts import with_conflicting_columns


@pytest.fixture
def turns(spark):
    return lambda rows: spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def collect_chat_parts(chats):
    formatted = col("formatted")
    df = chats.select(
        "conv_id",
        "part",
        parse_turns(formatted),
        extract_loss_text(formatted, col("loss_spans")),
    )
    return {
        (conv_id, part): (list(map(tuple, parsed)), loss_text)
        for conv_id, part, parsed, loss_text in df.collect()
    }


def test_turns_are_sorted_merged_and_masked(turns):
    rows = [
        (1, 3, "assistant", "B😀"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "A"),
        (1, 1, "user", "<|x"),
    ]
    (chat,) = format_chats(turns(rows)).collect()
    assert chat.formatted == (
        "<|im_start|>user\nHi<|im_sep|><\\|x<|im_end|>\n<|im_start|>assistant\nA<|im_sep|>B😀<|im_end|>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["A", "B😀"]


def test_text_and_role_cannot_inject_special_tokens(turns):
    rng = Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_sep|>",
        "<|newline|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "😀",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(6)
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "<" + "\\" * 200_000 + "|")])
    rows = [
        (conv_id, index, *turn)
        for conv_id, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert collect_chat_parts(format_chats(turns(rows))) == {
        (conv_id, 0): (
            chat,
            "".join(text for role, text in chat if role == "assistant"),
        )
        for conv_id, chat in enumerate(chats)
    }


def test_handles_nulls_ties_duplicates_long_conversations_and_conflicting_columns(
    turns,
):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, None, "user", "late"),
    ]
    rows += [
        (1, 2, "assistant", "c"),
        (1, 2, "assistant", "c"),
        (None, 0, "assistant", None),
    ]
    assert collect_chat_parts(
        format_chats(
            with_conflicting_columns(turns(rows), "part", "turns", "formatted"),
            turns_per_part=2,
        )
    ) == {
        (1, 0): ([("user", "a"), ("user", "b"), ("", "")], ""),
        (1, 1): ([("assistant", "c"), ("assistant", "c")], "cc"),
        (1, None): ([("user", "late")], ""),
        (None, 0): ([("assistant", "")], ""),
    }
    assert format_chats(turns([])).collect() == []


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_part_size_is_bounded_with_duplicate_and_null_turn_numbers(
    turns, monkeypatch, rows_per_task
):
    monkeypatch.setattr(windows, "MAX_GROUP_ROWS", rows_per_task)
    sorted_turns = {
        1: [
            (7, "user", "numbered"),
            *((None, "assistant", f"{n:02}") for n in range(30)),
        ],
        None: [(0, "user", "same")] * 20 + [(90, "assistant", "last")],
    }
    rows = [
        (conv_id, *turn) for conv_id, chat in sorted_turns.items() for turn in chat
    ] + [(2, 7, "user", "alone")]
    Random(0).shuffle(rows)
    expected = {(2, 2): ([("user", "alone")], "")}
    for conv_id, chat in sorted_turns.items():
        for start in range(0, len(chat), 3):
            part = [turn[1:] for turn in chat[start : start + 3]]
            expected[conv_id, start // 3] = part, "".join(
                text for role, text in part if role == "assistant"
            )
    assert collect_chat_parts(format_chats(turns(rows), turns_per_part=3)) == expected
