"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

import textwrap
from collections import Counter
from random import Random
from unittest import mock

from tests.llm.support import generate_text, uses_python_worker, table
from tests.support import collect_sorted
from tillwatch.llm import quotations
from tillwatch.llm.quotations import format_chats, link_replies
from tillwatch.llm.tables import CORPUS_TABLES

MESSAGE_SCHEMA = CORPUS_TABLES["conversations"]


def test_reconstructs_random_threads_from_rewrapped_nested_quotes(
    spark, many_partitions
):
    rng, num_messages = Random(14), 150
    bodies = [
        f"{generate_text(rng, 12)}. {generate_text(rng, 9)}! Thanks."
        for _ in range(num_messages)
    ]
    parents = [
        rng.choice([n - 1, rng.randrange(n)]) if n % 50 else None
        for n in range(num_messages)
    ]

    def format_email(turn):
        lines, ancestor, quote_prefix = [bodies[turn]], parents[turn], ""
        while ancestor is not None and len(quote_prefix) < 6:
            lines += [f"{quote_prefix}On Monday, someone wrote:"]
            quote_prefix += "> "
            lines += [
                quote_prefix + line
                for line in textwrap.wrap(bodies[ancestor].upper(), 30)
            ]
            ancestor = parents[ancestor]
        return "\r\n".join(lines)

    def traverse_preorder(turn, depth):
        replies = (reply for reply in range(num_messages) if parents[reply] == turn)
        return [
            (turn, depth),
            *(
                node
                for reply in replies
                for node in traverse_preorder(reply, depth + 1)
            ),
        ]

    with mock.patch.object(quotations, "_MESSAGES_PER_WINDOW", 16):
        messages = [
            (1, turn, "user", format_email(turn)) for turn in range(num_messages)
        ]
        linked_df = link_replies(table(spark, MESSAGE_SCHEMA, messages))
    rows = linked_df.collect()
    turn_by_id = {row.message_id: row.turn for row in rows} | {None: None}
    assert sorted(
        (
            turn_by_id[r.thread_id],
            r.position,
            r.turn,
            r.depth,
            turn_by_id[r.parent_id],
            r.text,
        )
        for r in rows
    ) == [
        (root, position, turn, depth, parents[turn], bodies[turn])
        for root in range(0, num_messages, 50)
        for position, (turn, depth) in enumerate(traverse_preorder(root, 0))
    ]
    assert not uses_python_worker(linked_df)


def test_formats_edge_case_messages_as_chats(spark):
    long_text = "Word after word. " * 20_000 + "End."
    rows = [
        (1, 0, "user", "Is it late?\n\nIs it far?"),
        (1, 0, "user", "Is it late?\n\nIs it far?"),
        (1, 1, "assistant", "> Is it late?\nNo.\n>Is it far?\nAs I wrote:\nyes."),
        (1, None, None, "> > Is it far?\n> No.\nGood."),
        (2, 0, "user", "> Is it late?\n> Not from here."),
        (3, 0, "user", None),
        (4, 0, "user", "Hello."),
        (4, 1, "user", "Hello."),
        (4, 2, "assistant", "> hello\nHi."),
        (None, 0, "user", long_text),
        (None, 1, "user", "> End.\nOk."),
    ]
    messages_df = table(spark, MESSAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS key", "2 AS scope", "3 AS depth"
    )
    chats_df = format_chats(link_replies(messages_df), messages_per_part=2)
    assert collect_sorted(chats_df, "conv_id", "part", "turns", "chat") == [
        (None, 0, [0, 1], f"<|user|>\n{long_text}<|end|>\n<|user|>\nOk.<|end|>"),
        (
            *(1, 0, [0, 1]),
            "<|user|>\nIs it late?\n\nIs it far?<|end|>\n"
            "<|assistant|>\nNo.\nAs I wrote:\nyes.<|end|>",
        ),
        (1, 1, [None], "<|unknown|>\nGood.<|end|>"),
        (2, 0, [0], "<|user|>\n> Is it late?\n> Not from here.<|end|>"),
        (3, 0, [0], "<|user|>\n<|end|>"),
        (4, 0, [0], "<|user|>\nHello.<|end|>"),
        (4, 0, [1, 2], "<|user|>\nHello.<|end|>\n<|assistant|>\nHi.<|end|>"),
    ]


def test_preserves_messages_with_same_turn_and_handles_empty_input(spark):
    same_turn_df = table(
        spark,
        MESSAGE_SCHEMA,
        [(1, 0, "user", "A."), (1, 0, "user", "B."), (1, 0, None, "A.")],
    )
    assert collect_sorted(link_replies(same_turn_df), "text", "position") == [
        ("A.", 0),
        ("A.", 0),
        ("B.", 0),
    ]
    assert format_chats(link_replies(same_turn_df.limit(0))).collect() == []


def test_duplicate_rows_and_self_quotes_do_not_affect_links(spark, many_partitions):
    rows = [
        *[(1, -9000, "user", "First. Second.")] * 40,
        *[(1, 0, "user", "> First.\n> Third.\nThird.")] * 40,
        (1, 9000, "user", "> Second\n>\n> unknown\nFourth."),
        (1, 90_000, "user", "> unknown\n> > Third.\nFifth."),
        (2, 90_000, "user", "> Third.\nElsewhere."),
    ]
    linked_df = link_replies(
        table(spark, MESSAGE_SCHEMA, rows).selectExpr("*", "1 AS row", "2 AS id")
    )
    assert collect_sorted(linked_df, "conv_id", "position", "depth", "text") == [
        (1, 0, 0, "First. Second."),
        (1, 1, 1, "> Third.\nThird."),
        (1, 2, 2, "> unknown\nFifth."),
        (1, 3, 1, "> unknown\nFourth."),
        (2, 0, 0, "> Third.\nElsewhere."),
    ]


def test_removes_only_matched_quotes(spark):
    unchanged_texts = [
        "Fix this:\n>>> print(1)\n1",
        "Kant wrote:\n> Dare to\n> know.\nWhy?",
        "So\n>>> ...",
    ]
    partially_matched_text = (
        "Ann wrote:\n\n> Fix this\n>\n> Why?\nBecause.\nHume wrote:\n> Be a man."
    )
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate([*unchanged_texts, partially_matched_text])
    ]
    linked_df = link_replies(table(spark, MESSAGE_SCHEMA, rows))
    texts = [text for _, text in collect_sorted(linked_df, "turn", "text")]
    assert texts == [*unchanged_texts, "Because.\nHume wrote:\n> Be a man."]


def test_links_match_brute_force_search_of_earlier_messages(spark, many_partitions):
    rng = Random(5)
    sentences = [f"{'a' * length}." for length in range(1, 40)]

    def generate_message(conv_id):
        lines = {(rng.randrange(3), rng.choice(sentences)) for _ in range(5)}
        text = "\n".join("> " * level + sentence for level, sentence in lines)
        return conv_id, rng.choice([None, 3, 3, rng.randrange(99)]), "user", text

    messages_by_text = {
        row[3]: row for row in map(generate_message, [1] * 900 + [2] * 30)
    }
    with mock.patch.object(quotations, "_MESSAGES_PER_WINDOW", 50):
        messages_df = table(spark, MESSAGE_SCHEMA, messages_by_text.values())
        actual = dict(
            collect_sorted(link_replies(messages_df), "message_id", "parent_id")
        )
    latest_sources, expected = {}, {}
    sorted_messages = collect_sorted(
        quotations._add_message_keys(messages_df), "conv_id", "order", "id", "text"
    )
    for conv_id, order, message_id, text in sorted_messages:
        lines = [(line.count(">"), line.lstrip("> ")) for line in text.split("\n")]
        matched_chars = Counter()
        for level, sentence in lines:
            if level and (conv_id, sentence) in latest_sources:
                matched_chars[level, latest_sources[conv_id, sentence]] += (
                    len(sentence) - 1
                )
        candidates = [
            (-level, num_chars, *source)
            for (level, source), num_chars in matched_chars.items()
        ]
        expected[message_id] = max(candidates)[-1] if candidates else None
        latest_sources |= {
            (conv_id, content): (order, message_id)
            for level, content in lines
            if not level
        }
    assert actual == expected
