"""Tests for quote-based reply threading and quote removal. The chat messages are synthetic."""

import random
import re

from pyspark.sql import functions as F

from skytally.llm import quotations
from skytally.llm.quotations import build_conversations, order_replies
from skytally.llm.tables import CORPUS_COLUMNS, read_corpus_table
from skytally.sources.tables import literal_table
from tests.comparing import get_physical_plan, rows
from tests.llm.corpus import prose, read_table_rows, with_conflicting_columns


def make_messages_df(spark, messages):
    return with_conflicting_columns(
        literal_table(spark, messages, CORPUS_COLUMNS["conversations"])
    )


def test_orders_replies_after_quoted_messages(spark):
    texts = [
        "Good morning. Which train goes to the coast? I leave at noon.",
        "Has anyone seen my umbrella\nIt is green",
        "On Monday, Kim wrote:\r\n> WHICH TRAIN goes\r\n> to the coast?\r\n\r\nTake the slow one.",
        " > It is green\nIt is in the hall.",
        "> > Which train goes to the coast? I leave at noon.\n>\n> Take the slow one.\nWhy?\n> Never said.\nOdd.",
        "```\n>>> It is in the hall.\n```\nIs 2 > 1?",
        "> Said only later.\nToo early.",
        "Said only later. Take the slow one.",
    ]
    other_conv_message = (2, 0, "user", "> It is green\nNot here.")
    messages = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    ordered_df = order_replies(make_messages_df(spark, [*messages, other_conv_message]))
    assert rows(
        ordered_df,
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "thread",
        "quotes",
        "content",
    ) == [
        (1, 1, 0, None, 0, None, texts[0]),
        (1, 2, 2, 0, 0, [(1, 0)], "Take the slow one."),
        (1, 3, 4, 2, 0, [(1, 2), (2, 0)], "Why?\nOdd."),
        (1, 4, 1, None, 1, None, texts[1]),
        (1, 5, 3, 1, 1, [(1, 1)], "It is in the hall."),
        (1, 6, 5, None, 5, None, texts[5]),
        (1, 7, 6, None, 6, None, "Too early."),
        (1, 8, 7, None, 7, None, texts[7]),
        (2, 1, 0, None, 0, None, "Not here."),
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_physical_plan(ordered_df))


def test_handles_nulls_duplicates_and_long_messages(spark):
    lines = [prose(i, 4) for i in range(20_000)]
    messages = [
        *[(1, 0, None, "\n".join(lines))] * 2,
        (1, 1, "user", "".join(f"> {line}\n" for line in lines)),
        *((1, 2, "user", None), (1, 2, "user", ""), (1, None, "user", "> quote\nlast")),
        *((None, 0, "user", "Hello."), (None, 1, "user", "> Hello.\nHi.")),
    ]
    ordered_df = order_replies(make_messages_df(spark, messages))
    assert rows(ordered_df, "conv_id", "turn", "reply_to", "content") == [
        *((None, 0, None, "Hello."), (None, 1, None, "Hi."), (1, None, None, "last")),
        *(
            (1, 0, None, "\n".join(lines)),
            (1, 1, 0, ""),
            (1, 2, None, None),
            (1, 2, None, ""),
        ),
    ]
    assert rows(ordered_df, "conv_id", "position", "turn") == [
        *((None, 1, 0), (None, 2, 1)),
        *((1, 1, 0), (1, 2, 1), (1, 3, 2), (1, 4, 2), (1, 5, None)),
    ]


def test_long_threads_are_numbered_across_tasks_and_split_into_parts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    messages = [
        (1, turn, "user", f"> Message {turn - 2}.\nMessage {turn}.")
        for turn in range(24)
    ]
    parts = rows(
        build_conversations(make_messages_df(spark, messages), turns_per_row=12),
        "part",
        "messages.turn",
    )
    assert parts == [(0, list(range(0, 24, 2))), (1, list(range(1, 24, 2)))]


def test_orders_branching_threads_depth_first(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng, reply_turns = random.Random(4), range(1, 60)
    star_parents = [0 for _ in reply_turns]
    comb_parents = [(turn - 1) // 2 * 2 for turn in reply_turns]
    forest_parents = [
        rng.choice([None, *range(max(0, turn - 9), turn)]) for turn in reply_turns
    ]
    conversations = [
        [None, *parents] for parents in (star_parents, comb_parents, forest_parents)
    ]

    def traverse_depth_first(parents, root=None):
        for turn, parent in enumerate(parents):
            if parent == root:
                yield turn
                yield from traverse_depth_first(parents, turn)

    messages = [
        (conv_id, turn, "user", f"> Message {parent}.\nMessage {turn}.")
        for conv_id, parents in enumerate(conversations)
        for turn, parent in enumerate(parents)
    ]
    actual = rows(
        build_conversations(make_messages_df(spark, messages)),
        "conv_id",
        "messages.turn",
    )
    assert actual == [
        (conv_id, list(traverse_depth_first(parents)))
        for conv_id, parents in enumerate(conversations)
    ]


def test_deduplicates_messages_within_conversation(spark):
    messages = [
        (1, 0, "user", "Hello."),
        (1, 1, None, "> Hello.\nHi."),
        (1, 2, "user", None),
    ] * 3
    conversations_df = build_conversations(make_messages_df(spark, messages))
    assert rows(conversations_df, "messages.content", "messages.reply_to") == [
        (["Hello.", "Hi.", None], [None, 0, None])
    ]


def test_splits_parts_by_position_regardless_of_turn_numbering(spark):
    turns_by_conv = {
        1: [-2, -1, 0, 1, 2],
        2: [5, 2**63 - 1, None],
        3: [3, 4],
        None: [None],
    }
    messages = [
        (conv_id, turn, "user", "Hello.")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    conversations_df = build_conversations(
        make_messages_df(spark, messages), turns_per_row=3
    )
    assert rows(conversations_df, "conv_id", "part", "messages.turn") == [
        *((None, 0, [None]), (1, 0, [-2, -1, 0]), (1, 1, [1, 2])),
        *((2, 0, turns_by_conv[2]), (3, 0, [3, 4])),
    ]


def test_skewed_key_does_not_produce_oversized_rows(spark):
    texts = [f"Message {i}." for i in range(1000)]
    messages_df = make_messages_df(spark, [(None, 0, "user", text) for text in texts])
    parts = rows(
        build_conversations(messages_df, turns_per_row=50), "part", "messages.content"
    )
    assert [(part, len(contents)) for part, contents in parts] == [
        (part, 50) for part in range(20)
    ]
    assert sorted(text for _, contents in parts for text in contents) == sorted(texts)
    assert (
        quotations._build_ordered_blocks(messages_df, 50)
        .select(F.max(F.size("messages")))
        .first()[0]
        < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(build_conversations(make_messages_df(spark, []))) == []


def test_conversations_without_quotes_are_unchanged(spark, sample_dir):
    conversations_df = build_conversations(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    actual = rows(
        conversations_df.select("conv_id", F.posexplode("messages")),
        "conv_id",
        "pos",
        "col.role",
        "col.content",
    )
    assert actual == sorted(
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
