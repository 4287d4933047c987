"""Check chat repairs against brute-force and dynamic programming references. All turns here are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from splitline.llm import jobs
from splitline.llm.auction import Arc, AuctionSolver, collapse_layers
from splitline.llm.chat_repair import plan_repairs, build_repair_report, apply_repairs
from splitline.llm.turn_lattice import END, START, EditCosts, TurnLattice
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, stored, table

KINDS = st.sampled_from(["s", "u", "a", "?", "s~", "u~", "a~", "x"])
COSTS = st.builds(
    EditCosts,
    st.integers(1, 4),
    st.integers(0, 9),
    st.integers(1, 5),
    st.integers(0, 5),
)
ARCS = st.lists(
    st.builds(Arc, st.integers(0, 4), st.integers(0, 2), st.just("")),
    min_size=1,
    max_size=3,
    unique=True,
)


def enumerate_repairs(kinds, costs, roles="", cost=0, audit=""):
    if not re.fullmatch("s?(ua)*u?", roles) or "III" in audit:
        return
    if not kinds and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for role in "ua":
        yield from enumerate_repairs(
            kinds, costs, roles + role, cost + costs.insert, audit + "I"
        )
    if kinds:
        kind, *rest = kinds
        yield from enumerate_repairs(
            rest, costs, roles, cost + costs.delete, audit + "D"
        )
        if kind != "x":
            cost += costs.truncated * ("~" in kind)
            yield from enumerate_repairs(
                rest, costs, roles + kind[0], cost, audit + "K"
            )
            for role in "ua":
                yield from enumerate_repairs(
                    rest, costs, roles + role, cost + costs.rerole, audit + "R"
                )


def reference_report(rows, costs=EditCosts()):
    """Build the expected report from a conversation's (turn, role, text) rows, keeping the best repair per last role."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}
    messages = [row[2:] for row in rows]

    def extend_repairs(repairs, edit, edit_cost, role, text):
        allowed_transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
        return [
            (role[0], (cost + edit_cost, audit + edit, [*lines, f"{role}:{text}"]))
            for last_role, (cost, audit, lines) in repairs
            if role and role[0] in allowed_transitions[last_role]
        ]

    def add_insertions(repairs):
        for role in ("user", "assistant", "user"):
            repairs = repairs + extend_repairs(repairs, "I", costs.insert, role, "")
        return repairs

    best_repairs, defects, seen = [("", (0, "", []))], [], set()
    for role, text in messages:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defects.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else last_char not in ".!?"
        )
        seen.add((role, text))
        prefixes, truncation_cost = add_insertions(best_repairs), costs.truncated * (
            defects[-1] is True
        )
        candidates = [
            (last_role, (cost + costs.delete, audit + "D", lines))
            for last_role, (cost, audit, lines) in prefixes
        ]
        if defects[-1] in (True, False):
            candidates += extend_repairs(prefixes, "K", truncation_cost, role, text)
            for new_role in ("user", "assistant"):
                candidates += extend_repairs(
                    prefixes, "R", truncation_cost + costs.rerole, new_role, text
                )
        best_repairs = list(dict(sorted(candidates, reverse=True)).items())
    cost, audit, lines = min(
        repair
        for last_role, repair in add_insertions(best_repairs)
        if last_role in ("", "a")
    )
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    defect_counts = (defects.count(defect) for defect in ("blank", "duplicate", True))
    return (
        n_missing_turns,
        *defect_counts,
        n_invalid_transitions,
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows, costs=EditCosts()):
    chats = defaultdict(list)
    for conv_id, *row in rows:
        chats[conv_id].append(row)
    return {
        conv_id: reference_report(chat_rows, costs)
        for conv_id, chat_rows in chats.items()
    }


@settings(deadline=None)
@given(st.lists(KINDS, max_size=4), COSTS)
def test_auction_finds_lexicographically_first_min_cost_repair(kinds, costs):
    edits = TurnLattice(costs).edits([*kinds, END], START, START)
    assert (
        sum(step.cost for step in edits),
        "".join(step.edit for step in edits),
    ) == min(enumerate_repairs(kinds, costs))


@given(st.lists(st.lists(ARCS, min_size=3, max_size=3), min_size=1, max_size=5))
def test_shortest_paths_and_tie_breaking_match_brute_force(layers):
    for origin in range(3):
        paths = []
        for choices in product(range(3), repeat=len(layers)):
            path = []
            for layer, choice in zip(layers, choices):
                path += layer[path[-1].head if path else origin][choice : choice + 1]
            if len(path) == len(layers):
                paths.append((sum(arc.cost for arc in path), choices, path))
        best_by_end = {
            path[-1].head: (choices, cost, path)
            for cost, choices, path in sorted(paths, reverse=True)
        }
        for end in range(3):
            assert AuctionSolver(layers, end).shortest_path(origin) == (
                best_by_end[end][2] if end in best_by_end else None
            )
        assert collapse_layers(layers)[origin] == [
            Arc(cost, path[-1].head) for _, cost, path in sorted(best_by_end.values())
        ]


def test_repair_matches_worked_example(spark):
    messages = [
        ("system", "S."),
        ("user", "Q?"),
        ("user", "Q?"),
        ("user", "A! "),
        ("user", " "),
        ("assistant", "cut of"),
    ]
    rows = [(1, turn, *message) for turn, message in zip((0, 1, 1, 2, 5, 6), messages)]
    edits_df = plan_repairs(table(spark, "conversations", rows))
    assert build_repair_report(edits_df).first()[:8] == (1, 2, 1, 1, 1, 3, 7, "KKDRDD")
    repaired = apply_repairs(edits_df).orderBy("turn").collect()
    assert [row[2:] for row in repaired] == [
        ("system", "S."),
        ("user", "Q?"),
        ("assistant", "A! "),
    ]


@pytest.mark.parametrize(
    ("costs", "segment_rows"), [(EditCosts(), 32), (EditCosts(3, 4, 1, 2), 4)]
)
def test_edge_case_rows_and_multi_segment_conversations_match_reference(
    spark, rng, nothing_is_small, costs, segment_rows
):
    def make_row(conv_id, turn):
        role = rng.choice(
            ["user", "assistant"] * 4 + ["system", "agent", "tool", "", None]
        )
        text = rng.choice(
            [
                f"Text {rng.randrange(150)}.",
                f"Text {rng.randrange(10**6)}!\n",
                rng.choice(EDGE_CASE_TEXTS),
            ]
        )
        return conv_id, rng.choice([turn] * 8 + [None, turn + 3]), role, text

    turn_counts = {
        None: 6,
        -1: 250,
        **{conv_id: conv_id % 11 + 1 for conv_id in range(60)},
    }
    rows = [
        make_row(conv_id, turn)
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    rows += [
        (70, None, "user", "long " * 400_000 + "."),
        (70, None, "assistant", "Yes."),
        *[(71, 0, "user", "?")] * 40,
    ]
    conflicting_exprs = (
        f"'theirs' AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, "chat", "place", "rows", "step")
    )
    edits_df = plan_repairs(
        table(spark, "conversations", rows).selectExpr("*", *conflicting_exprs),
        costs,
        segment_rows,
    )
    assert {
        row.conv_id: row[1:] for row in build_repair_report(edits_df).collect()
    } == reference_reports(rows, costs)


def test_sample_repair_matches_reference_and_is_idempotent(spark, sample_dir, out):
    report_df = jobs.repair_conversations(spark, sample_dir, out)
    rows = [tuple(row.values()) for row in stored(sample_dir, "conversations")]
    assert {row.conv_id: row[1:] for row in report_df.collect()} == reference_reports(
        rows
    )
    assert {
        edit
        for row in jobs.repair_conversations(spark, out).collect()
        for edit in row.audit
    } == {"K"}
