"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random

from swapmeet.llm import queries
from swapmeet.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations_regardless_of_numbering_and_chunking(
    spark,
):
    rng = random.Random(1)
    options = [("user", "a"), ("assistant", "a"), ("use", "ra")]
    chats = {
        conv_id: rng.choices(options, [6, 3, 1], k=rng.randint(1, 7))
        for conv_id in range(300)
    }
    chats[300] = rng.choices(options, k=3000)
    chats[301] = chats[300][:-1]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in chats.items()
        for turn_number, turn in zip(
            sorted(rng.sample(range(-2, 2 * len(turns)), len(turns))), turns
        )
    ]
    expected = {
        conv_id: format_chatml(turns)
        for conv_id, turns in chats.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }
    actual = {}
    for row in (
        format_chats(table(spark, rows + rows[::7], TURN_SCHEMA), turns_per_part=4)
        .orderBy("part")
        .collect()
    ):
        actual[row.conv_id] = actual.get(row.conv_id, "") + row.text
    assert actual == expected


def test_formats_edge_case_turns_and_computes_training_spans(spark):
    long_text = "🙂" * 500_000
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", long_text),
        (1, None, None, "hello"),
        (1, 2, "assistant", ""),
    ]
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 5, "user", "y"),
        (3, 5, "user", "x"),
    ]
    rows += [(None, 0, "user", "lost")]
    turns = table(
        spark, [(*row, 1, 2) for row in rows], TURN_SCHEMA + ", part int, digest int"
    )
    chat, tied_chat = format_chats(turns).orderBy("conv_id").collect()
    assert chat.text == format_chatml(
        [
            ("unknown", "hello"),
            ("user", ""),
            ("assistant", long_text),
            ("assistant", ""),
        ]
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        long_text + "<|im_end|>\n",
        "<|im_end|>\n",
    ]
    assert (
        tied_chat.conv_id,
        tied_chat.part,
        tied_chat.n_turns,
        tied_chat.trained_spans,
    ) == (2, 0, 2, [])


def test_handles_custom_template_and_empty_input(spark):
    template = ChatTemplate("### ", ": ", "\n", trained_role="bot")
    (chat,) = format_chats(
        table(spark, [(1, 0, "me", "hi"), (1, 1, "bot", "yes")], TURN_SCHEMA), template
    ).collect()
    assert (chat.text, chat.trained_spans) == ("### me: hi\n### bot: yes\n", [(20, 24)])
    assert format_chats(table(spark, [], TURN_SCHEMA)).collect() == []


def test_renders_all_sample_conversations(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rendered = queries.formatted_chats(spark, data_dir).collect()
    assert (
        sum(chat.n_turns for chat in rendered)
        == queries.read_table(spark, data_dir, "conversations").count()
    )
