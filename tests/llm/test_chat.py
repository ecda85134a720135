"""Tests for chat formatting. All conversations are synthetic test data."""

import random

import pytest

from reelstats.llm.chat import END, SEPARATOR, START, UNSPLIT_PART, ChatFormat
from reelstats.llm.tables import CONVERSATIONS
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import make_dataframe

FRAGMENTS = [
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<",
    "|",
    "\\",
    "\n",
    " ",
    "assistant",
    "😀",
]


@pytest.fixture(scope="module")
def chat():
    return ChatFormat()


def conversations(spark, turns):
    rows = (dict(zip(CONVERSATIONS.schema.names, turn)) for turn in turns)
    return make_dataframe(spark, rows, CONVERSATIONS).repartition(3)


def test_loss_mask_selects_only_assistant_tokens(spark, chat):
    turns = [(1, 1, "assistant", "\n Hi you"), (1, 0, "user", "a<|b")]
    (row,) = chat.apply(conversations(spark, turns)).collect()
    assert (
        row.text
        == f"{START}user{SEPARATOR}a<\\|b{END}{START}assistant{SEPARATOR}\n Hi you{END}"
    )
    assert (
        row.part == UNSPLIT_PART
        and row.token_ids[-1] == chat.tokenizer.special_tokens[END]
    )
    assert row.loss_mask == [False] * (len(row.token_ids) - 4) + [True] * 3 + [False]


def test_text_and_role_cannot_inject_special_tokens(spark, chat):
    rng = random.Random(0)

    def make_payload():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    messages = {
        conv_id: [
            (rng.choice(["assistant", "user", make_payload()]), make_payload())
            for _ in range(4)
        ]
        for conv_id in range(150)
    }
    messages[-1] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS[1:], prose(1, 400_000)]
    ]
    turns = [
        (conv_id, i, *x)
        for conv_id in messages
        for i, x in enumerate(messages[conv_id])
    ]
    formatted_df = chat.apply(conversations(spark, turns))
    rows = formatted_df.select(
        "conv_id", "token_ids", chat.turns(), chat.trained_texts()
    ).collect()
    assert len(rows) == len(messages)
    special_ids = set(chat.tokenizer.special_tokens.values())
    for conv_id, token_ids, parsed_turns, targets in rows:
        assert list(map(tuple, parsed_turns)) == messages[conv_id]
        assert targets == [
            text for role, text in messages[conv_id] if role == "assistant" and text
        ]
        assert sum(token_id in special_ids for token_id in token_ids) == 3 * len(
            parsed_turns
        )


def test_handles_nulls_ties_and_duplicate_rows(spark, chat):
    turns = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 2, "user", "a")]
    turns += [(1, 0, None, None), (1, 2, "user", "a"), (None, 0, "assistant", None)]
    input_df = with_conflicting_columns(
        conversations(spark, turns), "part", "said", "turns", "token_ids"
    )
    assert dict(chat.apply(input_df).select("conv_id", chat.turns()).collect()) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "")],
    }
    assert chat.apply(conversations(spark, [])).collect() == []


def test_oversized_conversation_is_split_losslessly(spread_out, chat):
    turns = [
        (7, i**2 // 3, ("user", "assistant")[i % 2], prose(i, 9)) for i in range(300)
    ]
    input_df = conversations(spread_out, [*turns, (8, 0, "user", "short")])
    unsplit_row = chat.apply(input_df).where("conv_id = 7").first()
    *parts, short_row = (
        chat.apply(input_df, max_bytes=2000).orderBy("conv_id", "part").collect()
    )
    assert short_row.part == UNSPLIT_PART and len(parts) > 10
    assert all(x.part > UNSPLIT_PART and len(x.text.encode()) < 2200 for x in parts)
    for column in ("text", "token_ids", "loss_mask"):
        assert [element for part in parts for element in part[column]] == list(
            unsplit_row[column]
        )
