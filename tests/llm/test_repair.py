"""Tests for conversation repair. All conversation turns are synthetic."""

import random
from itertools import batched, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitmill.execution import create_small_dataframe
from fitmill.llm import edit_search
from fitmill.llm.queries import repair_report
from fitmill.llm.repair import (
    conversation_aggregates,
    repair_conversations,
    explode_repaired_turns,
)
from tests.helpers import collect_by_key
from tests.llm import chats
from tests.llm.corpus import (
    sort_rows,
    physical_plan,
    collect_sorted_tuples,
    with_clashing_columns,
)

TURN_SEQUENCES = st.lists(
    st.tuples(st.sampled_from("uauasx"), st.sampled_from("---ttbd")),
    min_size=1,
    max_size=60,
)


def run_repair_search(initials, faults):
    best = edit_search.find_min_cost_edits(initials, faults)
    return best.cost, best.audit


def letters(stretch):
    return "".join(initial for initial, _ in stretch), "".join(
        fault for _, fault in stretch
    )


@pytest.mark.parametrize(
    "initials, faults, expected",
    [
        ("", "", (0, "")),
        ("sua", "--t", (1, "KKK")),
        ("s", "-", (3, "D")),
        ("a", "-", (2, "IK")),
        ("uuua", "----", (2, "KRKK")),
        ("uua", "t--", (3, "DKK")),
        ("uua", "-d-", (3, "KDK")),
        ("sx", "--", (4, "KIR")),
    ],
)
def test_search_returns_expected_cost_and_edits(initials, faults, expected):
    assert run_repair_search(initials, faults) == expected


def test_search_matches_brute_force_on_short_sequences():
    turn_types = list(product("suax", "-tb"))
    sequences = [
        *product(turn_types),
        *product(turn_types, repeat=2),
        *random.Random(0).sample([*product(turn_types, repeat=3)], 150),
    ]
    for search_args in map(letters, sequences):
        assert (
            run_repair_search(*search_args)
            == chats.min_cost_brute_force(*search_args)
            == chats.min_cost_dp(*search_args)
        )


@settings(deadline=None)
@given(TURN_SEQUENCES, st.integers(1, 9))
def test_chunked_search_matches_full_search(stretch, chunk_size):
    chunks = [letters(chunk) for chunk in batched(stretch, chunk_size)]
    transition_costs = [
        edit_search.compute_transition_costs(*chunk, last=i == len(chunks))
        for i, chunk in enumerate(chunks, 1)
    ]
    results = [
        edit_search.find_min_cost_edits(*chunk, *boundary_states)
        for chunk, boundary_states in zip(chunks, edit_search.route(transition_costs))
    ]
    combined = sum(result.cost for result in results), "".join(
        result.audit for result in results
    )
    assert (
        combined
        == run_repair_search(*letters(stretch))
        == chats.min_cost_dp(*letters(stretch))
    )


@pytest.mark.parametrize(
    "initials, faults",
    [("u", "-"), ("uua", "t--"), ("uxa", "---"), ("s", "t"), ("sua", "---")],
)
def test_search_is_optimal_with_many_ties_and_loose_bounds(initials, faults):
    search_args = (initials * 512)[:512], (faults * 512)[:512]
    assert run_repair_search(*search_args) == chats.min_cost_dp(*search_args)


def test_report_matches_reference_on_edge_case_rows(spark):
    rows = [
        *chats.random_turns(1, [*range(12)] * 5 + [1300]),
        *chats.EDGE_CASE_TURNS,
        (None, 1, "user", "Anyone?"),
    ]
    turns_df = with_clashing_columns(chats.make_turns_df(spark, rows))
    turns_df = turns_df.selectExpr("*", "1 AS piece", "1 AS item", "1 AS audit")
    conv_ids_df = create_small_dataframe(
        spark, [(0,), (1,), (1,), (999,)], "conv_id long"
    )
    expected = chats.reference_repair(chats.group_sorted_turns(rows, [0, 999]))
    assert collect_by_key(repair_report(turns_df, conv_ids_df), "conv_id") == {
        key: report for key, (report, _) in expected.items()
    }


def test_long_conversations_are_repaired_in_chunks(either_spark):
    rows = chats.random_turns(2, [3, 7, 8, 14, 15, 400])
    rows += [(None, None, "user", f"Unnumbered {i % 25}.") for i in range(30)] + [
        (9, 1, "user", " ")
    ] * 20
    chunks_df = repair_conversations(
        chats.make_turns_df(either_spark, rows), piece_turns=7
    )
    expected = chats.reference_repair(chats.group_sorted_turns(rows))
    totals = collect_by_key(
        chunks_df.groupBy("conv_id").agg(*conversation_aggregates()), "conv_id"
    )
    assert totals.keys() == expected.keys()
    assert all(
        totals[key].items() < report.items() for key, (report, _) in expected.items()
    )
    repaired_turns = [
        (row[0], *row[-2:])
        for row in collect_sorted_tuples(explode_repaired_turns(chunks_df))
    ]
    assert repaired_turns == [
        (key, *turn) for (key,) in sort_rows(zip(expected)) for turn in expected[key][1]
    ]


def test_gap_count_is_null_on_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_sorted_tuples(
        repair_report(chats.make_turns_df(spark, rows)), "gaps", "audit"
    ) == [(None, "KK")]


def test_typical_conversations_require_one_shuffle(spark, small_tables):
    chunks_df = repair_conversations(
        spark.read.parquet(f"{small_tables}/conversations.parquet")
    )
    assert (
        physical_plan(chunks_df).count("Exchange"),
        physical_plan(chunks_df).count("ArrowEvalPython"),
    ) == (1, 1)


def test_empty_input(spark):
    assert repair_report(chats.make_turns_df(spark, [])).collect() == []
