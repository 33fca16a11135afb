"""Tests for the prefix trie. All conversation turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitmill.execution import create_small_dataframe
from fitmill.llm.lcp_intervals import (
    SparseTable,
    find_lcp_intervals,
    compute_lcp_array,
    locate_symbols,
)
from fitmill.llm.prefix_trie import build_trie
from fitmill.llm.queries import trie_report
from tests.helpers import collect_by_key
from tests.llm import chats
from tests.llm.corpus import collect_sorted_tuples, with_clashing_columns


def branching_turns(seed, count, max_turns):
    """Return IDs and turn rows for conversations that each copy a prefix (or all) of an earlier one and may extend it."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        parent = rng.choice(conversations)
        prefix = parent[: rng.choice([len(parent), rng.randint(0, len(parent))])]
        suffix = [
            (rng.choice("ua"), "é" * rng.randrange(3))
            for _ in range(rng.choice([0, 1, 2, 6]))
        ]
        conversations.append((prefix + suffix)[:max_turns])
    ids = rng.sample(range(-50_000, 50_000), len(conversations))
    return ids, [
        (conv_id, turn, *message)
        for conv_id, messages in zip(ids, conversations)
        for turn, message in enumerate(messages)
    ]


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=40))
def test_sparse_table_returns_minimum_of_every_range(values):
    starts, ends = np.triu_indices(len(values))
    assert SparseTable(np.array(values)).least(starts, ends).tolist() == [
        min(values[start : end + 1]) for start, end in zip(starts, ends)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=6), min_size=1, max_size=40))
def test_lcp_intervals_match_sequences_sharing_each_prefix(words):
    words = sorted(words)
    offsets = np.cumsum([0, *map(len, words)])
    word_ids, positions = locate_symbols(offsets)
    lcps = compute_lcp_array(np.array(list("".join(words))), offsets)
    for word_id, pos, left, right in zip(
        word_ids, positions, *find_lcp_intervals(lcps[1:-1], word_ids, positions + 1)
    ):
        prefix = words[word_id][: pos + 1]
        assert [*range(left, right + 1)] == [
            i for i, word in enumerate(words) if word.startswith(prefix)
        ]


def test_report_matches_reference_on_edge_case_rows(spark):
    ids, rows = branching_turns(1, 200, 12)
    rows += [
        (conv_id, turn, *message)
        for turn, (conv_id, _, *message) in enumerate(chats.EDGE_CASE_TURNS)
    ]
    rows += [(60_000, None, "user", "Unnumbered")] * 2 + [(60_000, -1, "user", None)]
    # Add two conversations whose shared prefix is longer than one chunk, and one heavily duplicated conversation.
    rows += [
        (conv_id, turn, "user", str(turn if turn < 600 else conv_id))
        for conv_id in (-1, -2)
        for turn in range(1, 700)
    ]
    rows += [(70_000 + 37 * i, 0, "user", "Hello") for i in range(500)]
    turns_df = chats.make_turns_df(
        spark, [*rows, (None, 0, "user", "Of no conversation")]
    )
    turns_df = with_clashing_columns(turns_df).selectExpr(
        "*", "1 AS path", "1 AS size", "1 AS rank", "1 AS depth"
    )
    conv_ids_df = create_small_dataframe(
        spark, zip([*ids, ids[0], None]), "conv_id long"
    )
    assert collect_by_key(
        trie_report(turns_df, conv_ids_df), "conv_id", "depth"
    ) == chats.reference_trie(chats.group_sorted_turns(rows, ids))


@pytest.mark.parametrize(
    "session, piece_turns, block_size", [("spark", 3, 7), ("salting_spark", 512, 1)]
)
def test_trie_is_independent_of_chunk_and_block_size(
    request, session, piece_turns, block_size
):
    _, rows = branching_turns(2, 150, 14)
    conversations = chats.group_sorted_turns(rows)
    turns_df = chats.make_turns_df(request.getfixturevalue(session), rows)
    trie = build_trie(turns_df, piece_turns=piece_turns, block_size=block_size)
    nodes = collect_by_key(trie.nodes, "conv_id", "depth")
    end_nodes = collect_sorted_tuples(trie.ends)
    for node in nodes.values():
        node_id = node.pop("node_id")
        node["ends_sha256"] = chats.sha256(
            ",".join(
                str(conv_id)
                for conv_id, end_node_id in end_nodes
                if end_node_id == node_id
            )
        )
    assert nodes == chats.reference_trie(conversations)


def test_deterministic_order_of_tied_turns_and_custom_token_count(spark):
    tied_turns = [("user", "one two"), ("assistant", "three four")]
    rows = [
        (1, 0, *tied_turns[0]),
        (1, 0, *tied_turns[1]),
        (2, 0, *tied_turns[1]),
        (2, 0, *tied_turns[0]),
    ]
    trie = build_trie(
        chats.make_turns_df(spark, rows), tokens=F.size(F.split("text", " "))
    )
    assert collect_sorted_tuples(trie.nodes, "depth", "n_convs", "saved_tokens") == [
        (0, 2, 4),
        (1, 2, 4),
        (2, 2, 2),
    ]


def test_empty_input(spark):
    assert trie_report(chats.make_turns_df(spark, [])).collect() == []
