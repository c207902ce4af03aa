"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from tallywalk.llm.auction import (
    AFTER_SYSTEM,
    START,
    STATES,
    EditLattice,
    get_closing_edits,
)
from tallywalk.llm.conversations import repair_conversations, explode_repaired_turns
from tallywalk.llm.queries import summarize_repairs
from tests.helpers import assert_same_rows, get_executed_plan, frame, collect_rows
from tests.llm.chats import (
    TURN_SCHEMA,
    find_min_cost_repair,
    compute_expected_digests,
    generate_conversation,
)

CONFLICTING_COLUMN_NAMES = ("part", "rows", "count", "cost", "steps", "a.b")


def turns(spark, rows):
    return (
        frame(spark, rows, TURN_SCHEMA)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))
        .repartition(3)
    )


def repair_with_lattice(symbols):
    lattice = EditLattice(symbols)
    edits, state = lattice.trace(START)
    edits += get_closing_edits(state, len(symbols))
    assert lattice.cost_from(START) == sum(edit.cost for edit in edits)
    return lattice.cost_from(START), "".join(edit.edit for edit in edits)


def repair_by_enumeration(symbols):
    """Find the minimum-cost repair by trying every edit of every row, with up to two inserts per gap."""
    inserts = [
        (5 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for symbol in symbols:
        truncation_cost = 5 * symbol.isupper()
        keep_or_relabel = [
            (truncation_cost, "K", symbol.lower()),
            (truncation_cost + 1, "R", "u"),
            (truncation_cost + 1, "R", "a"),
        ]
        choices += [
            [(2, "D", ""), *(keep_or_relabel if symbol != "x" else [])],
            inserts,
        ]
    scripts = (zip(*script) for script in itertools.product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def test_lattice_matches_enumeration_on_all_short_conversations():
    for size in range(3):
        for symbols in map("".join, itertools.product("suaoxSUAO", repeat=size)):
            assert repair_with_lattice(symbols) == repair_by_enumeration(
                symbols
            ), symbols


@pytest.mark.parametrize("alphabet", ["suaoxSUAO", "uuua", "sx", "oU"])
def test_lattice_matches_dynamic_programming(alphabet):
    rng = random.Random(1)
    for size in [*range(40)] * 5 + [1500]:
        symbols = "".join(rng.choices(alphabet, k=size))
        rows = [
            (
                0,
                s.lower(),
                "",
                "blank" if s == "x" else "truncated" if s.isupper() else None,
            )
            for s in symbols
        ]
        assert repair_with_lattice(symbols) == find_min_cost_repair(rows)[:2], symbols


def test_unreachable_end_state_has_infinite_cost():
    end_costs = [0 if state == AFTER_SYSTEM else math.inf for state in STATES]
    assert list(map(EditLattice("uSa" * 9, end_costs).cost_from, STATES)) == [
        57,
        54,
        math.inf,
        math.inf,
    ]
    assert list(map(EditLattice("ua" * 20, end_costs).cost_from, STATES)) == [
        math.inf,
        80,
        math.inf,
        math.inf,
    ]


def test_repair_matches_hand_computed_example(spark):
    chat = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
        ("user", "And"),
    ]
    rows = [(1, 2 * turn, *row) for turn, row in enumerate(chat)] + [
        (2, 0, "user", "Alone.")
    ]
    repaired_df = repair_conversations(turns(spark, rows))
    assert_same_rows(
        repaired_df.drop("steps"),
        [(1, 0, True, 4, 0, 1, 1, 3, 5), (2, 0, True, 0, 0, 0, 0, 0, 2)],
    )
    assert sorted(collect_rows(explode_repaired_turns(repaired_df))) == [
        (1, 0, 0, "system", "Be brief.", "K", 0),
        (1, 0, 1, "user", "Why?", "K", 2),
        (1, 0, 2, "assistant", "Because.", "R", 6),
    ]
    assert (
        get_executed_plan(repair_conversations(frame(spark, rows, TURN_SCHEMA))).count(
            "Exchange"
        )
        == 1
    )


def test_handles_edge_cases_and_skewed_conversation(spark):
    long_text = "word " * 200_000
    rows = [
        row
        for conv_id in range(1, 300)
        for row in generate_conversation(conv_id, conv_id % 9)
    ] + generate_conversation(None, 2500)
    rows += [
        (-1, None, "user", long_text + ending) for ending in ("a.", "b.", "b.", "c")
    ]
    conv_ids = {None, *range(-1, 300)}
    result = summarize_repairs(
        turns(spark, rows), frame(spark, zip(conv_ids), "conv_id bigint")
    )
    assert_same_rows(result, compute_expected_digests(rows, conv_ids))


def test_repair_is_independent_of_part_size(spark):
    rows = [
        row
        for conv_id in range(1, 120)
        for row in generate_conversation(conv_id, conv_id % 14)
    ]
    rows += [(0, 1, "user", "Same.")] * 17 + [
        (-1, turn, "system", f"Rule {turn}.") for turn in range(7)
    ]
    unsplit_rows, split_rows = (
        repair_conversations(turns(spark, rows), size, 5).toArrow().to_pylist()
        for size in (256, 2)
    )
    assert (
        max(sum(step["edit"] != "I" for step in part["steps"]) for part in split_rows)
        == 2
    )
    for expected in unsplit_rows:
        parts = sorted(
            (part for part in split_rows if part["conv_id"] == expected["conv_id"]),
            key=lambda part: part["part"],
        )
        assert [step for part in parts for step in part["steps"]] == expected["steps"]
        assert all(
            sum(part[name] for part in parts) == expected[name]
            for name in ("gaps", "illegal", "cost")
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        explode_repaired_turns(repair_conversations(turns(spark, []))).collect() == []
    )
