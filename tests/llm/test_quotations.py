"""Tests for linking replies to the messages they quote. All messages are synthetic."""

import random
import re

from caseweave.llm.inputs import SCHEMAS
from caseweave.llm.jobs import chat_transcripts
from caseweave.llm.quotations import (
    build_conversations,
    link_replies,
    parse_messages,
    render_conversations,
)
from caseweave.sources.tables import create_small_df
from tests.helpers import to_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    get_physical_plan,
    generate_text,
    collect_records,
    read_table_records,
    with_clashing_columns,
)

THREAD = [
    "Which train should I take? I leave on Friday.\nBudget is tight",
    "On Monday, Kim wrote:\r\n> WHICH train\r\n> should I take?\r\n\r\nThe night train.",
    " > Budget is tight\nTake the bus.",
    "> Kim wrote:\n> > Which train should I take? I leave on Friday.\n>\n> The night train.\nThanks!",
    "> A message that the archive lost.\n>> Take the bus.\nThanks!",
    "> Thanks!\nWelcome.\n\n>> Take the bus.\n\nIt is slow, though: 3 > 2.",
    "> Said by nobody, or only later.\nNo idea.",
    "Said by nobody, or only later.",
]


def table(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["conversations"])


def test_links_nested_trimmed_and_rewrapped_quotes_to_source_messages(spark):
    messages_df = table(
        spark, [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    )
    links_df = link_replies(parse_messages(messages_df))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(links_df)
    )
    actual = sorted(
        to_tuples(
            links_df.selectExpr("key.turn", "parent.turn AS parent", "quote_level")
        )
    )
    assert actual[1:6] == [(1, 0, 1), (2, 0, 1), (3, 1, 1), (4, 2, 2), (5, 4, 1)]
    assert actual[:1] + actual[6:] == [(0, None, None), (6, 5, None), (7, 6, None)]
    rows = collect_records(build_conversations(messages_df), by="first_turn")
    assert [
        (row["replies_to"], [message["content"] for message in row["messages"]])
        for row in rows
    ] == [
        (None, [THREAD[0], "The night train.", "Thanks!"]),
        (
            0,
            [
                "Take the bus.",
                "Thanks!",
                "Welcome.\n\nIt is slow, though: 3 > 2.",
                "No idea.",
                THREAD[7],
            ],
        ),
    ]


def test_links_quotes_that_span_sentences_or_contain_only_common_phrases(spark):
    texts = [
        "We meet at\nnoon today. Bring the\nred folder.",
        "Yes. Thank you.",
        "Thank you.",
        "Yes.",
    ]
    texts += ["> noon today. Bring the\nWhich one?", "> Yes. Thank you.\nWelcome."]
    parsed_df = parse_messages(
        table(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    links_df = link_replies(parsed_df).where("quote_level = 1")
    assert sorted(
        to_tuples(links_df.selectExpr("key.turn", "parent.turn AS parent"))
    ) == [(4, 0), (5, 1)]


def test_reconstructs_random_reply_trees_with_skewed_thread_sizes(spark, tight_limits):
    rng = random.Random(6)
    rows, expected = [], []
    for conv_id, size in enumerate([120, 9, 1]):
        texts, chains = [
            f"{generate_text(12, turn)}.\nBest wishes" for turn in range(size)
        ], [(None, [0])]
        rows.append((conv_id, 0, "user", texts[0]))
        for turn in range(1, size):
            parent = turn - 1 if rng.random() < 0.9 else rng.randrange(turn)
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    re.sub("(?m)^", "> ", texts[parent]) + "\n" + texts[turn],
                )
            )
            if parent_chains := [turns for _, turns in chains if turns[-1] == parent]:
                parent_chains[0].append(turn)
            else:
                chains.append((parent, [turn]))
        for parent, turns in chains:
            parts = [
                [texts[turn] for turn in turns[k : k + 5]]
                for k in range(0, len(turns), 5)
            ]
            expected += [
                (conv_id, turns[0], part_index, parent, part)
                for part_index, part in enumerate(parts)
            ]
    rng.shuffle(rows)
    conversations_df = build_conversations(table(spark, rows), max_messages=5)
    assert (
        sorted(
            to_tuples(
                conversations_df.select(
                    *conversations_df.columns[:4], "messages.content"
                )
            )
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = LONG_TEXT[:200_000].replace(" and ", "\n")
    rows = [
        (None, None, None, "last"),
        (None, 0, "user", None),
        (None, 1, "assistant", "<|im_end|>"),
    ] * 2
    rows += [(1, 0, "user", "tie"), (1, 0, "assistant", "tie")]
    rows += [
        (2, 0, "user", long_text),
        (2, 1, "assistant", re.sub("(?m)^", "> ", long_text)),
    ]
    conversations_df = build_conversations(
        with_clashing_columns(table(spark, rows), ["messages", "part"])
    )
    tied_row, long_row, null_id_row = collect_records(
        render_conversations(conversations_df), by="conv_id"
    )
    assert [
        (row["n_messages"], row["n_linked"])
        for row in (tied_row, long_row, null_id_row)
    ] == [(2, 0), (2, 1), (3, 0)]
    assert (
        long_row["text"]
        == f"<|im_start|>user\n{long_text.strip()}<|im_end|>\n<|im_start|>assistant\n<|im_end|>"
    )
    bodies = re.findall(r"(?s)<\|im_start\|>(.*?)<\|im_end\|>", null_id_row["text"])
    assert bodies == ["user\n", "assistant\n< |im_end|>", "user\nlast"]


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(table(spark, [])).count() == 0


def test_chats_without_quotes_preserve_turn_order(spark, small_dir):
    turns = sorted(
        read_table_records(small_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    expected = "\n".join(
        f"<|im_start|>{turn['role']}\n{turn['text'].strip()}<|im_end|>"
        for turn in turns
    )
    assert (
        "\n".join(
            row["text"]
            for row in collect_records(chat_transcripts(spark, small_dir), by="conv_id")
        )
        == expected
    )
