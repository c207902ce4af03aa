"""Find minimum-cost edits for a sequence of conversation turns.

Based on Bertsekas, "An auction algorithm for shortest paths" (1991).

Each lattice node pairs the number of rows consumed with a state of the pattern ``(s?(ua)+)?``. Each
arc is an edit with an integer cost. A node's price never exceeds the cost of an outgoing arc plus
the price of that arc's target; the arc is *tight* when the two are equal. The algorithm maintains a
single path and extends it along a tight arc from its last node. If there is none, it raises that
node's price until an arc becomes tight, and contracts the path. Once the path reaches a terminal
node, the origin's price is the minimum cost, and the shortest paths are exactly the tight ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
N_STATES = len(STATES)
# The expected next role and the resulting state, indexed by current state.
EXPECTED_TRANSITIONS = (
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
)

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATION_COST = 5
# Cost of the inserts needed to complete a conversation from each state.
CLOSING_COSTS = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

# Each row is encoded as its role's initial (s, u, a, or o for any other role), uppercase if truncated.
OTHER_ROLE, MUST_GO = "o", "x"
# Run auctions every STRIDE rows, last row first. Each stops at a settled node, so total time is linear.
STRIDE = 16


class Arc(NamedTuple):
    edit: str
    cost: int
    step: int


class Edit(NamedTuple):
    """An edit applied at index ``row`` (before it, for inserts), with the assigned ``role``, if any."""

    edit: str
    row: int
    role: str | None
    cost: int


@cache
def _arcs(symbol: str, state: int) -> tuple[Arc, ...]:
    """Return the edits available at a row, in ASCII order. ``step`` is the offset to the target node."""
    role, next_state = EXPECTED_TRANSITIONS[state]
    arcs = [
        Arc(DELETE, COSTS[DELETE], N_STATES),
        Arc(INSERT, COSTS[INSERT], next_state - state),
    ]
    if symbol != MUST_GO:
        penalty = TRUNCATION_COST if symbol.isupper() else 0
        if state == START and symbol in "sS":
            arcs.append(
                Arc(KEEP, COSTS[KEEP] + penalty, N_STATES + AFTER_SYSTEM - state)
            )
        edit = KEEP if symbol.lower() == role[0] else REROLE
        arcs.append(Arc(edit, COSTS[edit] + penalty, N_STATES + next_state - state))
    return tuple(arcs)


class EditLattice:
    """Edit lattice over the rows in ``symbols``. ``terminal_costs`` is the remaining cost from each final state."""

    def __init__(self, symbols: str, terminal_costs: Sequence[float] = CLOSING_COSTS):
        self._end = len(symbols) * N_STATES
        self._arcs = [_arcs(symbol, state) for symbol in symbols for state in STATES]
        self.prices = [0] * self._end + list(terminal_costs)
        self._settled = set(range(self._end, self._end + N_STATES))
        # Inserts form a cycle between these two states, so if neither can finish their prices would rise forever.
        cycle_states = (AFTER_USER, AFTER_ASSISTANT)
        infeasible_states = (
            cycle_states
            if all(terminal_costs[state] == math.inf for state in cycle_states)
            else ()
        )
        for row in reversed(range(len(symbols))):
            node = row * N_STATES
            lower_bound = min(
                self.prices[node + N_STATES : node + 2 * N_STATES]
            ) + COSTS[DELETE] * (symbols[row] == MUST_GO)
            self.prices[node : node + N_STATES] = [
                math.inf if state in infeasible_states else lower_bound
                for state in STATES
            ]
            if row and row % STRIDE == 0:
                for state in STATES:
                    self._auction(node + state)

    def cost_from(self, state: int) -> float:
        """Return the minimum cost of editing all rows starting from ``state``, including the terminal cost."""
        self._auction(state)
        return self.prices[state]

    def trace(self, state: int) -> tuple[list[Edit], int]:
        """Return the minimum-cost edits from ``state`` and the final state, breaking ties by edit code in ASCII order.

        Runs a depth-first search over tight arcs in that order, without revisiting dead ends.
        """
        self._auction(state)
        path, edits, dead_ends = [state], [], set()
        while (node := path[-1]) < self._end:
            tight_arcs = (
                arc
                for arc in self._arcs[node]
                if self.prices[node] == arc.cost + self.prices[node + arc.step]
            )
            if arc := next(
                (arc for arc in tight_arcs if node + arc.step not in dead_ends), None
            ):
                role = (
                    EXPECTED_TRANSITIONS[node % N_STATES][0]
                    if arc.edit in (INSERT, REROLE)
                    else None
                )
                path.append(node + arc.step)
                edits.append(Edit(arc.edit, node // N_STATES, role, arc.cost))
            else:
                dead_ends.add(path.pop())
                edits.pop()
        return edits, node - self._end

    def _auction(self, origin: int) -> None:
        prices, path = self.prices, [origin]
        while (node := path[-1]) not in self._settled and prices[origin] < math.inf:
            min_cost, step = min(
                (cost + prices[node + step], step) for _, cost, step in self._arcs[node]
            )
            if prices[node] == min_cost:
                path.append(node + step)
            else:
                prices[node] = min_cost
                if node != origin:
                    path.pop()
        self._settled.update(path)


def get_closing_edits(state: int, row: int) -> list[Edit]:
    """Return the inserts needed to complete a conversation that is in ``state`` after its last row."""
    edits = []
    while CLOSING_COSTS[state]:
        role, state = EXPECTED_TRANSITIONS[state]
        edits.append(Edit(INSERT, row, role, COSTS[INSERT]))
    return edits
