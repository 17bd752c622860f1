"""Pure-Python reference for conversation repair, using a memoized search over all edit sequences."""

import hashlib
import re
from collections import defaultdict
from functools import cache

from tests.llm.support import WORD_PATTERN


def find_turn_faults(turns):
    for index, (_, role, text) in enumerate(turns):
        words = WORD_PATTERN.findall(text or "")
        if not words:
            yield "blank"
        elif any(earlier_turn[1:] == (role, text) for earlier_turn in turns[:index]):
            yield "duplicate"
        else:
            yield None if words[-1][-1] in ".!?" else "truncated"


def find_min_cost_repair(roles, faults):
    """Return the minimum cost, its edit sequence and the (role, source index) of each repaired turn."""

    @cache
    def solve_without_insert(index, prev_initial):
        candidates = (
            [(0, "", ())] if index == len(roles) and prev_initial in ("", "a") else []
        )

        def add_candidate(cost, edit, role, source_index):
            initial = (role or "?")[0]
            if prev_initial + initial in ("s", "u", "su", "ua", "au"):
                suffix = solve(index + (source_index is not None), initial)
                candidates.append(
                    (
                        cost + suffix[0],
                        edit + suffix[1],
                        ((role, source_index), *suffix[2]),
                    )
                )

        if index < len(roles):
            suffix = solve(index + 1, prev_initial)
            candidates.append((4 + suffix[0], "D" + suffix[1], suffix[2]))
        if index < len(roles) and faults[index] in (None, "truncated"):
            truncation_penalty = 3 if faults[index] else 0
            add_candidate(truncation_penalty, "K", roles[index], index)
            for role in ("user", "assistant"):
                add_candidate(3 + truncation_penalty, "R", role, index)
        return min(candidates, default=(float("inf"), "", ()))

    @cache
    def solve(index, prev_initial, inserts_left=4):
        role = "assistant" if prev_initial == "u" else "user"
        if not inserts_left:
            return solve_without_insert(index, prev_initial)
        cost, edits, turns = solve(index, role[0], inserts_left - 1)
        return min(
            solve_without_insert(index, prev_initial),
            (cost + 3, "I" + edits, ((role, None), *turns)),
        )

    for index in reversed(range(len(roles))):
        for prev_initial in ("", "s", "u", "a"):
            solve(index, prev_initial)
    repair = solve(0, "")
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repair[2]))
    return repair


def compute_reference_repairs(rows, extra_ids=()):
    """Return the report rows and the repaired (role, text) pairs, both keyed by conversation id."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in extra_ids})
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))
    reports, repaired = {}, {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda turn: [(value is not None, value) for value in turn])
        roles, faults = [role for _, role, _ in turns], list(find_turn_faults(turns))
        cost, edits, alignment = find_min_cost_repair(roles, faults)
        repaired[conv_id] = [
            (role, "" if index is None else turns[index][2])
            for role, index in alignment
        ]
        turn_numbers = {number for number, _, _ in turns} - {None}
        initials = [(role or "?")[0] for role in roles]
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired[conv_id])
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])
            ),
            cost,
            edits,
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
    return reports, repaired
