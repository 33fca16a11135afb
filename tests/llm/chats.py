"""Small test conversations and naive reference implementations of the chat operators. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

from fitmill.execution import create_small_dataframe

TURN_FIELDS = "conv_id long, turn long, role string, text string"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
EDGE_CASE_TURNS = [
    (-7, None, None, None),
    (-7, None, "user", "Who is there?"),
    (-7, 5, "assistant", "No one.\r\n\v"),
    (2**62, 0, "user", "word " * 200_000),
    (2**62, 0, "user", "word " * 200_000),
    (2**62, 0, "assistant", "漢字 🙂!"),
    (2**62, 9, "", "a:b."),
    (-8, -3, "User", "\xa0"),
    (-8, 2, "üser", " \t"),
    (-9, 0, "a:", "b"),
    (-10, 0, "a", ":b"),
]


def random_turns(
    seed, lengths, roles=("user", "assistant") * 3 + ("system", "tool"), num_texts=40
):
    """Generate conversations of the given lengths with every defect type, gaps, and duplicate and null turn numbers."""
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for _ in range(length):
            turn = None if rng.random() < 0.05 else rng.randrange(2 * length)
            text = rng.choices(
                [f"line {rng.randrange(num_texts)}{rng.choice('..!? ')}", " ", None],
                [18, 1, 1],
            )[0]
            rows.append((conv_id, turn, rng.choice(roles), text))
    return rows


def make_turns_df(spark, rows):
    return create_small_dataframe(spark, rows, TURN_FIELDS).repartition(3)


def group_sorted_turns(rows, conv_ids=()):
    """Return sorted (turn, role, text) tuples keyed by conversation ID."""
    grouped = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def apply_role_edits(initials, audit):
    """Apply an edit script to role initials; inserted and replaced roles follow user/assistant alternation."""
    result, remaining = "", iter(initials)
    for edit in audit:
        initial = None if edit == "I" else next(remaining)
        result += {"K": initial, "D": ""}.get(
            edit, "a" if result.endswith("u") else "u"
        )
    return result


def audit_cost(defects, audit):
    unresolved = [
        defect for defect, edit in zip(defects, audit.replace("I", "")) if edit != "D"
    ]
    return (
        None
        if {"b", "d"} & set(unresolved)
        else sum(EDIT_COSTS[edit] for edit in audit) + unresolved.count("t")
    )


def min_cost_brute_force(initials, defects):
    """Find the minimum-cost edit script by trying every edit per turn and up to two insertions per gap."""
    inserts = ("", "I", "II")
    audits = map(
        "".join,
        product(inserts, *[part for _ in initials for part in ("KRD", inserts)]),
    )
    valid_audits = (
        audit
        for audit in audits
        if VALID_ROLES_PATTERN.fullmatch(apply_role_edits(initials, audit))
    )
    return min(
        (cost, audit)
        for audit in valid_audits
        if (cost := audit_cost(defects, audit)) is not None
    )


def min_cost_dp(initials, defects):
    """Find the minimum-cost edit script by backward DP, tracking the best suffix for each previous role."""
    best = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for initial, defect in zip(reversed(initials), reversed(defects)):
        candidates = defaultdict(list)
        for prev_role, inserts, edit in product(best, ("", "I", "II"), "KRD"):
            roles = apply_role_edits(
                prev_role + initial, "K" * len(prev_role) + inserts + edit
            )
            is_valid = all(
                a + b in ("su", "ua", "au") for a, b in pairwise(roles)
            ) and (prev_role or roles[:1] in "su")
            if is_valid and (cost := audit_cost(defect, inserts + edit)) is not None:
                candidates[prev_role].append(
                    (cost + best[roles[-1:]][0], inserts + edit + best[roles[-1:]][1])
                )
        best = {
            prev_role: min(role_candidates)
            for prev_role, role_candidates in candidates.items()
        }
    return best[""]


def reference_repair(conversations):
    """Return the repair report and repaired (role, text) turns for each conversation."""
    results = {}
    for conv_id, rows in conversations.items():
        defects, seen = "", set()
        for _, role, text in rows:
            stripped = text.rstrip(" \t\n\v\f\r")
            defects += (
                "b"
                if not stripped
                else (
                    "d"
                    if (role, text) in seen
                    else "-" if stripped[-1] in ".!?" else "t"
                )
            )
            seen.add((role, text))
        initials = "".join(role[:1] or " " for _, role, _ in rows)
        cost, audit = min_cost_dp(initials, defects)
        repaired, remaining, repaired_initials = (
            [],
            iter(rows),
            iter(apply_role_edits(initials, audit)),
        )
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(remaining)
            if edit != "D":
                new_role = {"u": "user", "a": "assistant"}.get(next(repaired_initials))
                repaired.append((role if edit == "K" else new_role, text))
        turn_numbers = {turn for turn, _, _ in rows if turn is not None}
        report = {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                name: defects.count(name[0])
                for name in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired)
            ),
        }
        results[conv_id] = report, repaired
    return results


def reference_trie(conversations):
    """Build a trie one turn at a time and return its nodes keyed by (conv_id, depth)."""
    nodes = []

    def add_node(parent, text):
        depth = 0 if parent is None else parent["depth"] + 1
        nodes.append(
            {
                "parent": parent,
                "depth": depth,
                "size": len(text.encode()),
                "next": {},
                "ids": [],
                "ends": [],
            }
        )
        return nodes[-1]

    for conv_id, rows in sorted(conversations.items()):
        node = nodes[0] if nodes else add_node(None, "")
        node["ids"].append(conv_id)
        for _, role, text in rows:
            if (role, text) not in node["next"]:
                node["next"][role, text] = add_node(node, text)
            node = node["next"][role, text]
            node["ids"].append(conv_id)
        node["ends"].append(conv_id)
    for node in reversed(nodes):
        child_rows = [child["row"] for child in node["next"].values()]
        node["row"] = {
            "conv_id": node["ids"][0],
            "depth": node["depth"],
            "parent_conv_id": node["parent"] and node["parent"]["ids"][0],
            "n_convs": len(node["ids"]),
            "n_children": len(child_rows),
            "n_leaves": sum(row["n_leaves"] for row in child_rows) or 1,
            "saved_tokens": (len(node["ids"]) - 1) * node["size"]
            + sum(row["saved_tokens"] for row in child_rows),
            "ends_sha256": sha256(",".join(map(str, node["ends"]))),
        }
    return {(node["ids"][0], node["depth"]): node["row"] for node in nodes}
