"""Synthetic test conversations and a reference dynamic programming implementation of their repair."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Valid role transitions, keyed by role initial. The empty string is the start state.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def generate_conversation(conv_id: int | None, num_turns: int) -> list[tuple]:
    rng, rows = random.Random(conv_id or 0), []
    for turn in range(num_turns):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 8
            + ["system", "user", "agent", "tool", "User", "", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 9
            + [f"Cut {turn}", "Again?", "Yes! \n", "No.\xa0", "", " \t\x0b", None]
        )
        rows += [
            (conv_id, rng.choice([turn] * 9 + [turn + 1, turn + 3, None]), role, text)
        ] * rng.choice([1] * 9 + [3])
    return rows


def validate_turns(rows: list[tuple]) -> list[tuple]:
    """Sort ``(turn, role, text)`` rows and append each row's fault type, or ``None`` if it is valid."""
    filled_rows = [
        (turn, *(" " if value is None else value for value in content))
        for turn, *content in rows
    ]
    seen, result = set(), []
    for turn, role, text in sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = (
            "duplicate"
            if (role, text) in seen
            else (
                "truncated"
                if non_whitespace and non_whitespace[-1] not in ".!?"
                else None
            )
        )
        result.append((turn, role, text, fault if non_whitespace else "blank"))
        seen.add((role, text))
    return result


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Return the cost, edit script and output lines of the minimum-cost repair of validated rows.

    Uses dynamic programming over suffixes of the conversation.
    """

    def relax_inserts(best):
        for _ in range(3):
            for prev_role, role in (
                (prev_role, role)
                for prev_role in ALLOWED_NEXT_ROLES
                for role in ("user", "assistant")
            ):
                if role[0] in ALLOWED_NEXT_ROLES[prev_role]:
                    cost, script, lines = best[role[0]]
                    best[prev_role] = min(
                        best[prev_role], (cost + 5, "I" + script, [f"{role}:", *lines])
                    )
        return best

    best = relax_inserts(
        {
            prev_role: (0 if prev_role in ("", "a") else 10**9, "", [])
            for prev_role in ALLOWED_NEXT_ROLES
        }
    )
    for _, original_role, text, fault in reversed(rows):
        options = {
            prev_role: [(cost + 2, "D" + script, lines)]
            for prev_role, (cost, script, lines) in best.items()
        }
        for edit, edit_cost, role in (
            ("K", 0, original_role),
            ("R", 1, "user"),
            ("R", 1, "assistant"),
        ):
            for prev_role in ALLOWED_NEXT_ROLES:
                if (
                    fault in (None, "truncated")
                    and role
                    and role[0] in ALLOWED_NEXT_ROLES[prev_role]
                ):
                    cost, script, lines = best[role[0]]
                    options[prev_role].append(
                        (
                            cost + edit_cost + 5 * bool(fault),
                            edit + script,
                            [f"{role}:{text}", *lines],
                        )
                    )
        best = relax_inserts(
            {prev_role: min(candidates) for prev_role, candidates in options.items()}
        )
    return best[""]


def compute_expected_digests(rows: list[tuple], conv_ids: set) -> list[tuple]:
    rows_by_conv, result = defaultdict(list), []
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    for conv_id in conv_ids:
        validated = validate_turns(rows_by_conv[conv_id])
        turns = {row[0] for row in validated} - {None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        fault_counts = [
            [row[3] for row in validated].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in zip(validated, validated[1:])
        )
        cost, script, lines = find_min_cost_repair(validated)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        result.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, script, digest)
        )
    return result
