"""Minimum-cost edits that make conversation roles alternate, using run-length dynamic programming.

Valid sequences of role initials match `(s?(ua)+)?`, which a four-state automaton recognizes. Each
turn is a symbol with a matrix of state transition costs. Min-plus matrix multiplication is
associative, so a run of identical symbols takes one step per bit of its length, and the segments
of a long conversation can be summarized independently.

An edit script (`audit`) lists edits by their initials: Delete, Insert, Keep and Rerole. Ties
between minimum-cost scripts are broken by taking the first in ASCII order.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, lru_cache
from typing import NamedTuple

STATES = START, OPENED, ASKED, ANSWERED = range(4)

_NEXT_STATE = {
    (START, "s"): OPENED,
    (START, "u"): ASKED,
    (OPENED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}

# Indexed by state: the role of an inserted or reroled turn, and the edits that end a conversation.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_FINAL_INSERTIONS = ("", "II", "I", "")

_CHOICE_CACHE_SIZE = 1 << 16

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free, but a `truncated` turn is penalized unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )


class TurnSymbol(NamedTuple):
    """The automaton's input symbol for a turn: its role initial and its fault, if any."""

    initial: str
    fault: str | None


class EditStep(NamedTuple):
    """A single edit, with its turn index (None for an insertion) and the new role, if any."""

    edit: str
    row: int | None
    new_role: str | None
    fault: str | None
    cost: int


class TransitionCost(NamedTuple):
    """The minimum cost of a conversation segment for a given entry and exit state."""

    entry: int
    exit: int
    cost: int


class RepairPlanner:
    """Plans repairs for fixed edit costs, memoizing matrix powers and edit choices."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._ending_costs = tuple(
            costs.insert * len(inserts) for inserts in _FINAL_INSERTIONS
        )
        self._power = cache(self._power)
        self._costs_before = lru_cache(_CHOICE_CACHE_SIZE)(self._costs_before)
        self._unrolled = lru_cache(_CHOICE_CACHE_SIZE)(self._unrolled)

    def audit(
        self,
        symbols: Sequence[TurnSymbol],
        entry_state: int = START,
        exit_state: int | None = None,
    ) -> str:
        """Return the edit script from `entry_state` to `exit_state` (any accepting state if None)."""
        blocks = list(_split_runs_into_powers_of_two(symbols))
        costs_to_go = [
            self._ending_costs if exit_state is None else _unit_cost_vector(exit_state)
        ]
        for block in reversed(blocks[1:]):
            costs_to_go.append(self._costs_before(*block, costs_to_go[-1]))
        state, edits = entry_state, []
        for block in blocks:
            block_edits, state = self._unrolled(*block, state, costs_to_go.pop())
            edits.append(block_edits)
        return "".join(edits) + (_FINAL_INSERTIONS[state] if exit_state is None else "")

    def steps(
        self, symbols: Sequence[TurnSymbol], edit_script: str, state: int = START
    ) -> Iterator[EditStep]:
        """Yield an `EditStep` for each edit in the script."""
        rows = enumerate(symbols)
        for edit in edit_script:
            row, symbol = (None, None) if edit == "I" else next(rows)
            new_role = _EXPECTED_ROLES[state] if edit in "IR" else None
            cost, state = self._effect(edit, symbol, state)
            yield EditStep(edit, row, new_role, symbol and symbol.fault, cost)

    def crossings(self, symbols: Sequence[TurnSymbol]) -> list[TransitionCost]:
        """Return a segment's feasible state transitions, sorted by edit script."""
        cost_matrix = tuple(map(_unit_cost_vector, STATES))
        for block in _split_runs_into_powers_of_two(symbols):
            cost_matrix = _min_plus_matmul(cost_matrix, self._power(*block))
        transitions = (
            TransitionCost(a, b, cost_matrix[a][b])
            for a, b in itertools.product(STATES, STATES)
        )
        feasible = (t for t in transitions if t.cost < math.inf)
        return sorted(feasible, key=lambda t: self.audit(symbols, t.entry, t.exit))

    def route(self, segments: Sequence[Sequence[TransitionCost]]) -> list[int]:
        """Return the optimal entry state of each consecutive segment, given their `crossings`."""
        costs_to_go = [self._ending_costs]
        for transitions in reversed(segments[1:]):
            min_costs = [math.inf] * len(STATES)
            for t in transitions:
                min_costs[t.entry] = min(
                    min_costs[t.entry], t.cost + costs_to_go[-1][t.exit]
                )
            costs_to_go.append(min_costs)
        entry_states = [START]
        for transitions, costs in zip(segments[:-1], reversed(costs_to_go)):
            candidates = (t for t in transitions if t.entry == entry_states[-1])
            entry_states.append(
                min(candidates, key=lambda t: t.cost + costs[t.exit]).exit
            )
        return entry_states

    def _effect(
        self, edit: str, symbol: TurnSymbol | None, state: int
    ) -> tuple[int, int | None]:
        """Return an edit's cost and the next state, which is None if the edit is not allowed."""
        costs = self._costs
        expected_state = _NEXT_STATE[state, _EXPECTED_ROLES[state][0]]
        if edit == "I":
            return costs.insert, expected_state
        if edit == "D":
            return costs.delete, state
        if symbol.fault not in (None, "truncated"):
            return 0, None
        penalty = costs.truncated if symbol.fault else 0
        if edit == "R":
            return costs.rerole + penalty, expected_state
        return penalty, _NEXT_STATE.get((state, symbol.initial))

    def _choices(
        self, symbol: TurnSymbol, state: int
    ) -> Iterator[tuple[int, str, int]]:
        """Yield the cost, edits and next state for each way to consume one turn.

        At most two insertions are tried, since a third would create a cycle.
        """
        for n_inserts in range(3):
            for edit in "DKR":
                cost, next_state = self._effect(edit, symbol, state)
                if next_state is not None:
                    yield n_inserts * self._costs.insert + cost, "I" * n_inserts + edit, next_state
            _, state = self._effect("I", None, state)

    def _power(self, symbol: TurnSymbol, exponent: int) -> Matrix:
        """Return the minimum-cost transition matrix for `2 ** exponent` turns of this symbol."""
        if exponent:
            half = self._power(symbol, exponent - 1)
            return _min_plus_matmul(half, half)
        matrix = [[math.inf] * len(STATES) for _ in STATES]
        for state, row in enumerate(matrix):
            for cost, _, next_state in self._choices(symbol, state):
                row[next_state] = min(row[next_state], cost)
        return tuple(map(tuple, matrix))

    def _costs_before(
        self, symbol: TurnSymbol, exponent: int, cost_to_go: Vector
    ) -> Vector:
        """Propagate `cost_to_go` backwards over `2 ** exponent` turns and subtract the minimum.

        Only relative costs affect a choice, and they take few distinct values, so they cache well.
        """
        costs = [
            _min_plus_dot(row, cost_to_go) for row in self._power(symbol, exponent)
        ]
        return tuple(cost - min(costs) for cost in costs)

    def _unrolled(
        self, symbol: TurnSymbol, exponent: int, state: int, cost_to_go: Vector
    ) -> tuple[str, int]:
        """Return the optimal edits and exit state for `2 ** exponent` turns.

        `cost_to_go` holds the remaining cost from each state after those turns.
        """
        if not exponent:
            choices = self._choices(symbol, state)
            return min(
                (cost + cost_to_go[next_state], edits, next_state)
                for cost, edits, next_state in choices
            )[1:]
        half = (symbol, exponent - 1)
        left_edits, state = self._unrolled(
            *half, state, self._costs_before(*half, cost_to_go)
        )
        right_edits, state = self._unrolled(*half, state, cost_to_go)
        return left_edits + right_edits, state


def _split_runs_into_powers_of_two(
    symbols: Sequence[TurnSymbol],
) -> Iterator[tuple[TurnSymbol, int]]:
    """Split each run of equal symbols into `(symbol, exponent)` blocks of `2 ** exponent` turns."""
    for symbol, run in itertools.groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )


def _unit_cost_vector(state: int) -> Vector:
    return tuple(0 if other == state else math.inf for other in STATES)


def _min_plus_dot(left: Vector, right: Vector) -> float:
    return min(a + b for a, b in zip(left, right))


def _min_plus_matmul(left: Matrix, right: Matrix) -> Matrix:
    columns = list(zip(*right))
    return tuple(
        tuple(_min_plus_dot(row, column) for column in columns) for row in left
    )
