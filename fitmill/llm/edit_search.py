"""Find minimum-cost edits that give a segment of turns a valid role sequence, using depth-first branch-and-bound.

A segment is encoded as two strings with one letter per turn: the role ``initials`` and the ``faults`` (b for blank,
d for duplicate, t for truncated, - for none). An ``audit`` is an edit script made up of K (keep), R (reassign role),
D (delete) and I (insert).
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

# State machine for a valid conversation: an optional system turn followed by user/assistant pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
OPEN_STATES = range(END)
REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATION_COST = 1
MUST_DELETE_FAULTS = "bd"
SEGMENTS_PER_SEARCH = 16


class Transition(NamedTuple):
    """An edit script with its cost and resulting ``state``."""

    audit: str
    cost: int
    state: int


# Maps each state to the transitions that consume one turn or segment, in ASCII order of edit script.
Step = Mapping[int, Sequence[Transition]]

FINAL_STEP: Step = {
    state: [Transition("I" * missing, INSERT_COST * missing, END)]
    for state, missing in {
        START: 0,
        AFTER_SYSTEM: 2,
        AFTER_USER: 1,
        AFTER_ASSISTANT: 0,
    }.items()
}


def find_min_cost_edits(
    initials: str, faults: str, start: int = START, goal: int = END
) -> Transition | None:
    """Return a segment's minimum-cost edits, breaking ties by ASCII order, or None if ``goal`` is unreachable."""
    return _search(*_build_search_problem(initials, faults, goal == END), start, goal)


def compute_transition_costs(
    initials: str, faults: str, last: bool
) -> list[tuple[int, int, int]]:
    """Return (start, goal, minimum cost) for each reachable pair of states, sorted by edit script."""
    merged = _merge_steps(*_build_search_problem(initials, faults, last))
    ordered = sorted(
        (transition, start)
        for start, transitions in merged.items()
        for transition in transitions
    )
    return [(start, transition.state, transition.cost) for transition, start in ordered]


def route(stretches: Sequence[Sequence[tuple[int, int, int]]]) -> list[tuple[int, int]]:
    """Return each segment's start and goal states on the minimum-cost path through consecutive segments.

    ``stretches`` holds the ``compute_transition_costs`` result for each segment. Each transition's edit script
    is represented by a single character, so the search does not need the turns themselves.
    """
    steps = [
        {
            state: [
                Transition(chr(index), cost, goal)
                for index, (start, goal, cost) in enumerate(transitions)
                if start == state
            ]
            for state in OPEN_STATES
        }
        for transitions in stretches
    ]
    while len(steps) > 1:
        steps = [
            _merge_steps(batch, _min_suffix_costs(batch))
            for batch in batched(steps, SEGMENTS_PER_SEARCH)
        ]
    (best,) = steps[0][START]
    return [
        tuple(transitions[ord(char)][:2])
        for transitions, char in zip(stretches, best.audit)
    ]


def replay_edits(
    initials: str, edit_script: str, state: int = START
) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's original index (None if inserted) and new role (None if kept)."""
    repaired, index = [], 0
    for edit in edit_script:
        if edit == "K":
            repaired.append((index, None))
            state = _next_state(state, initials[index])
        elif edit != "D":
            repaired.append((index if edit == "R" else None, _expected_role(state)))
            state = _state_after_expected_role(state)
        index += edit != "I"
    return repaired


def _search(
    steps: Sequence[Step], lower_bounds: Sequence[int], start: int, goal: int
) -> Transition | None:
    """Run branch-and-bound, raising the cost limit from the lower bound until a path is found or ruled out."""
    slack = 1
    while True:
        incumbent, pruned = _branch_and_bound(
            steps, lower_bounds, start, goal, lower_bounds[0] + slack
        )
        if incumbent or not pruned:
            return incumbent
        slack *= 4


def _branch_and_bound(
    steps: Sequence[Step],
    lower_bounds: Sequence[int],
    start: int,
    goal: int,
    cost_limit: int,
) -> tuple[Transition | None, bool]:
    """Return the best path costing less than ``cost_limit``, and whether the bound pruned any prefix.

    Prefixes are popped in ASCII order, so when two reach a node at the same cost the earlier one
    dominates. Only the lowest cost seen so far needs to be stored for each node.
    """
    incumbent, pruned = (cost_limit, ""), False
    best_costs = [{} for _ in range(len(steps) + 1)]
    # START and AFTER_SYSTEM are unreachable after the first user turn.
    max_state = goal if goal < AFTER_USER else END
    stack = [(0, start, 0, "")]
    while stack:
        depth, state, cost, edit_script = stack.pop()
        if state > max_state or cost >= best_costs[depth].get(state, math.inf):
            continue
        if (cost + lower_bounds[depth], edit_script) >= incumbent:
            pruned = True
            continue
        best_costs[depth][state] = cost
        if depth < len(steps):
            stack += [
                (depth + 1, next_state, cost + step_cost, edit_script + edits)
                for edits, step_cost, next_state in reversed(steps[depth][state])
            ]
        elif state == goal:
            incumbent = cost, edit_script
    cost, edit_script = incumbent
    return (Transition(edit_script, cost, goal) if cost < cost_limit else None), pruned


def _merge_steps(steps: Sequence[Step], lower_bounds: Sequence[int]) -> Step:
    goals = {
        transition.state
        for transitions in steps[-1].values()
        for transition in transitions
    }
    return {
        start: sorted(
            filter(None, (_search(steps, lower_bounds, start, goal) for goal in goals))
        )
        for start in OPEN_STATES
    }


def _build_search_problem(
    initials: str, faults: str, is_final: bool
) -> tuple[list[Step], list[int]]:
    turns = list(zip(initials, faults))
    step_by_turn = {
        turn: {state: _candidate_transitions(state, *turn) for state in OPEN_STATES}
        for turn in set(turns)
    }
    return [step_by_turn[turn] for turn in turns] + [FINAL_STEP] * is_final, [
        *_suffix_bounds(initials, faults),
        0,
    ]


def _candidate_transitions(state: int, initial: str, fault: str) -> list[Transition]:
    """Return the candidate transitions for one turn, sorted by edit script.

    At most one insertion is tried, directly before a retained turn; any other insertion has a better equivalent.
    """
    transitions = [Transition("D", DELETE_COST, state)]
    if fault in MUST_DELETE_FAULTS:
        return transitions
    for prefix, prefix_state in (("", state), ("I", _state_after_expected_role(state))):
        cost = INSERT_COST * len(prefix) + TRUNCATION_COST * (fault == "t")
        transitions.append(
            Transition(
                f"{prefix}R",
                cost + REROLE_COST,
                _state_after_expected_role(prefix_state),
            )
        )
        if (next_state := _next_state(prefix_state, initial)) is not None:
            transitions.append(Transition(f"{prefix}K", cost, next_state))
    return sorted(transitions)


def _suffix_bounds(initials: str, faults: str) -> list[int]:
    """Return a lower bound on the cost of each suffix of turns, regardless of the preceding state.

    Faults have a fixed cost. In addition, one edit is required for each unknown role and for each
    greedily chosen, non-overlapping pair of adjacent turns with an invalid role order.
    """
    min_edit_cost = min(REROLE_COST, INSERT_COST, DELETE_COST - TRUNCATION_COST)
    lower_bounds, unpaired = [0], None
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in MUST_DELETE_FAULTS:
            lower_bounds.append(lower_bounds[-1] + DELETE_COST)
            continue
        needs_edit = initial not in "sua" or (
            unpaired is not None and initial + unpaired not in ("su", "ua", "au")
        )
        lower_bounds.append(
            lower_bounds[-1]
            + TRUNCATION_COST * (fault == "t")
            + min_edit_cost * needs_edit
        )
        unpaired = None if needs_edit else initial
    return lower_bounds[::-1]


def _min_suffix_costs(steps: Sequence[Step]) -> list[int]:
    min_costs = (
        min(t.cost for transitions in step.values() for t in transitions)
        for step in reversed(steps)
    )
    return list(accumulate(min_costs, initial=0))[::-1]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_role(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _next_state(state: int, initial: str) -> int | None:
    if initial == _expected_role(state)[0]:
        return _state_after_expected_role(state)
    return AFTER_SYSTEM if (state, initial) == (START, "s") else None
