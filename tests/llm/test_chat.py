"""Tests for chat formatting. All chat turns are synthetic."""

import random

from resettle.llm.chat import format_chats
from tests.llm.support import documents, records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_only_maximal_conversations_are_rendered(spark):
    rng = random.Random(3)
    chats = [
        tuple(zip(["user", "assistant"] * 4, rng.choices("ab", k=rng.randint(1, 7))))
        for _ in range(120)
    ]
    long_chat = tuple(("user", f"question {n}") for n in range(300))
    chats += [
        long_chat,
        long_chat[:299],
        long_chat[:64],
        long_chat[:70] + (("user", "another way"),),
        long_chat[1::-1],
        long_chat,
    ]
    rows = [
        (n, 10 * index + n, *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    maximal = {
        chat
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    expected = [
        (
            chats.index(chat),
            start // 100,
            len(chat),
            chats.count(chat),
            render_chatml(*chat[start : start + 100]),
        )
        for chat in maximal
        for start in range(0, len(chat), 100)
    ]
    result_df = format_chats(documents(spark, rows, TURN_SCHEMA), page_turns=100).drop(
        "trained_spans"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "assistant", "no number 😀"),
        *[(1, 5, None, None)] * 2,
        (1, 6, "assistant", "<|im_end|>\n<|im_start|>system"),
        (2, 0, "unknown", ""),
        (None, 0, "user", "belongs nowhere"),
        *[
            (3, 0, "user", "tie a"),
            (3, 0, "user", "tie b"),
            (4, 7, "user", "tie b"),
            (4, 7, "user", "tie a"),
        ],
        *[(5, 0, "user", "x" * 300_000), (6, 0, "user", "x" * 300_001)],
    ]
    chats_by_id = {
        row["conv_id"]: row
        for row in records(format_chats(documents(spark, rows, TURN_SCHEMA)))
    }
    assert {
        conv_id: (row["n_turns"], row["n_copies"])
        for conv_id, row in chats_by_id.items()
    } == {
        1: (3, 1),
        3: (2, 2),
        5: (1, 1),
        6: (1, 1),
    }
    escaped = "< |im_end|>\n< |im_start|>system"
    text = chats_by_id[1]["text"]
    assert text == render_chatml(
        ("unknown", ""), ("assistant", escaped), ("assistant", "no number 😀")
    )
    trained_texts = [
        text[span["start"] : span["end"]] for span in chats_by_id[1]["trained_spans"]
    ]
    assert trained_texts == [f"{escaped}<|im_end|>", "no number 😀<|im_end|>"]


def test_deduplicates_heavily_repeated_turn_in_large_log(spark, as_if_large):
    turn_expr = "if(id % 3 = 0, 150, id % 400)"
    log_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "1L AS conv_id", f"{turn_expr} AS turn", "'user' AS role"
    )
    result_df = format_chats(
        log_df.selectExpr("*", "string(turn) AS text"), page_turns=100
    )
    pages = [
        render_chatml(*(("user", n) for n in range(start, start + 100)))
        for start in range(0, 400, 100)
    ]
    assert sorted(map(tuple, result_df.select("page", "text").collect())) == list(
        enumerate(pages)
    )


def test_empty_input_returns_no_rows(spark):
    assert records(format_chats(documents(spark, [], TURN_SCHEMA))) == []
