"""Tests for reply linking and thread ordering. All messages are synthetic."""

import random
from collections import defaultdict

import pytest

from staycast.llm.quotations import build_conversations, link_replies
from staycast.llm.tree_order import STEPS_PER_BLOCK, with_depth_first_order
from staycast.runtime import create_local_df
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

THREADS = [
    (1, 0, "ada", "Shall we meet on Monday? The hall is free.\nBring maps."),
    (1, 1, "bo", "Has anyone seen my hat?"),
    (
        1,
        2,
        "cy",
        "On Friday, Ada wrote:\r\n\r\n> SHALL we meet\r\n> on Monday?\r\n\r\nMonday suits me.",
    ),
    (1, 3, "di", "> Has anyone seen my hat?\nOn the hook."),
    (
        1,
        4,
        "ada",
        "Settled.\n > > Shall we meet on Monday? The hall is free.\n>>Bring maps.\n> Monday suits me.",
    ),
    (1, 5, "bo", "> A lost message.\n>> Bring maps.\nWhich maps? 3 > 2, as Cy said:"),
    (1, 6, "cy", "> Written only later.\nToo early."),
    (1, 7, "di", "Written only later."),
    (2, 0, "eve", "> Bring maps.\nAnother conversation."),
    (3, None, None, None),
    (3, 0, "twin", "Same."),
    (3, 0, "twin", "Same."),
    (3, 0, "other", ""),
    (4, 0, "fay", "Version 2.5\tcosts 30 €, señor! Pay\nby Friday."),
    (4, 1, "gus", "> version 2.5 costs\n> 30, SEÑOR!\nToo dear."),
    (4, 2, "hal", "> Pay by Friday.\nDone."),
    (4, 3, "ivy", "> Version 2.5\nOnly a fragment."),
    (None, 0, "long", LONG_TEXT),
    (None, 1, "short", f"> {LONG_TEXT.splitlines()[-1]}"),
]


def messages(spark, rows):
    columns = ("conv_id", "turn", "role", "text")
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(
        create_local_df(
            spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
        )
    )


@pytest.fixture(scope="module")
def parts(spark):
    conversations_df = build_conversations(messages(spark, THREADS), part_size=5)
    return {(row.conv_id, row.part): row for row in conversations_df.collect()}


def test_threads_replies_under_quoted_messages_and_strips_quotes(parts):
    thread = parts[1, 0].messages + parts[1, 1].messages
    assert [message.position for message in thread] == list(range(8))
    assert [
        (msg.turn, msg.reply_to, msg.quote_level, msg.depth, msg.text) for msg in thread
    ] == [
        (0, None, None, 0, THREADS[0][3]),
        (2, 0, 1, 1, "Monday suits me."),
        (4, 2, 1, 2, "Settled."),
        (5, 0, 2, 1, "Which maps? 3 > 2, as Cy said:"),
        (1, None, None, 0, "Has anyone seen my hat?"),
        (3, 1, 1, 1, "On the hook."),
        (6, None, None, 0, "Too early."),
        (7, None, None, 0, "Written only later."),
    ]
    assert (parts[1, 0].n_messages, parts[1, 0].n_replies) == (5, 3)


def test_quotes_do_not_link_across_conversations(parts):
    assert [(message.reply_to, message.text) for message in parts[2, 0].messages] == [
        (None, "Another conversation.")
    ]


def test_matches_whole_sentences_ignoring_case_punctuation_and_wrapping(parts):
    assert [message.reply_to for message in parts[4, 0].messages] == [None, 0, 0, None]


def test_handles_nulls_ties_duplicates_and_long_texts(parts):
    *tied_messages, null_turn_message = parts[3, 0].messages
    assert sorted(message.role for message in tied_messages) == ["other", "twin"]
    assert (null_turn_message.turn, null_turn_message.role, null_turn_message.text) == (
        None,
        None,
        "",
    )
    assert [
        (message.reply_to, message.text) for message in parts[None, 0].messages
    ] == [(None, LONG_TEXT), (0, "")]


def test_empty_table_has_no_replies(spark):
    assert link_replies(messages(spark, [])).collect() == []


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_size", [1, 7, STEPS_PER_BLOCK])
def test_depth_first_order_matches_recursive_traversal(spark, block_size):
    rng = random.Random(4)
    topologies = {
        "chain": [None, *range(59)],
        "star": [None] + [0] * 30,
        "forest": [rng.choice([None, *range(node)]) for node in range(50)],
        "single": [None],
    }
    children = defaultdict(list)
    for group, parents in topologies.items():
        for node, parent in enumerate(parents):
            children[group, parent].append(node)

    def dfs(group, parent=None, depth=0):
        return [
            visit
            for node in children[group, parent]
            for visit in [(node, depth), *dfs(group, node, depth + 1)]
        ]

    rows = [
        {"group": group, "node": node, "parent": parent}
        for (group, parent), nodes in children.items()
        for node in nodes
    ]
    ordered_df = with_depth_first_order(
        create_local_df(spark, rows, "group string, node int, parent int"), block_size
    )
    expected = [
        (group, position, *visit)
        for group in topologies
        for position, visit in enumerate(dfs(group))
    ]
    assert sorted(
        ordered_df.select("group", "position", "node", "depth").collect()
    ) == sorted(expected)
