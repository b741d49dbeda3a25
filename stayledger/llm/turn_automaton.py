"""A state machine of valid chat role transitions, with minimum-cost repair of invalid turn sequences."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START, END = "start", "end"

ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}

# Maps role names from other chat formats to the canonical roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
    "observation": "tool",
}

Costs = Mapping[str, Mapping[str, float]]


class TurnRepair(NamedTuple):
    """The repair for one turn: its final ``role``, the empty turns ``inserted`` before it, and the edits applied."""

    cost: float
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


@dataclass(frozen=True)
class TurnAutomaton:
    """A state machine whose state is the role of the latest turn. ``legal`` lists the allowed transitions.

    A turn can be merged into the previous turn, relabelled, or have empty turns inserted before it.
    Inferring a missing or unknown role costs ``guess``. Turns are never relabelled as system or tool.
    """

    legal: Mapping[str, Sequence[str]] = field(default_factory=ALLOWED_TRANSITIONS.copy)
    relabel_to: tuple[str, ...] = ("user", "assistant")
    guess: float = 1.0
    merge: float = 2.0
    insert: float = 3.0
    relabel: float = 3.5

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: str = START,
        end_state: str = END,
    ) -> list[TurnRepair]:
        """Return the minimum-cost repairs between two states: one per turn, plus one if ``end_state`` is ``END``."""
        symbols = [*map(self._symbol, roles), *[END] * (end_state == END)]
        _, states = find_min_cost_path(
            [self._costs[symbol] for symbol in symbols], start_state, end_state
        )
        return [
            self._steps[symbol][src][dst]
            for symbol, src, dst in zip(symbols, states[:-1], states[1:], strict=True)
        ]

    def crossing_costs(self, roles: Sequence[str | None]) -> Costs:
        """Return the minimum cost of repairing ``roles`` from each start state to each reachable end state."""
        stages = [self._costs[self._symbol(role)] for role in roles]
        return {
            start_state: _relax(stages, start_state)[0] for start_state in self.legal
        }

    def states_between(self, segment_costs: Sequence[Costs]) -> list[str]:
        """Return the boundary states of consecutive segments along the minimum-cost path from ``START`` to ``END``."""
        _, states = find_min_cost_path([*segment_costs, self._costs[END]], START, END)
        return [*states[:-2], END]

    def _symbol(self, role: str | None) -> str | None:
        name = (role or "").strip().lower()
        name = ROLE_ALIASES.get(name, name)
        return name if name in self.legal and name != START else None

    @cached_property
    def _steps(self) -> dict[str | None, dict[str, dict[str, TurnRepair]]]:
        """The minimum-cost repair, where one exists, keyed by input symbol, source state and target state."""
        roles = [role for role in self.legal if role != START]
        return {
            symbol: {state: self._moves(state, symbol) for state in self.legal}
            for symbol in (*roles, None, END)
        }

    @cached_property
    def _costs(self) -> dict[str | None, Costs]:
        return {
            symbol: {
                state: {role: repair.cost for role, repair in repairs.items()}
                for state, repairs in table.items()
            }
            for symbol, table in self._steps.items()
        }

    def _moves(self, state: str, symbol: str | None) -> dict[str, TurnRepair]:
        insertions, repairs = self._fillers(state), {}
        for role in (
            [END] if symbol == END else filter(None, (symbol, *self.relabel_to))
        ):
            relabelled = role != symbol
            label_cost = relabelled * (self.relabel if symbol else self.guess)
            candidates = (
                [TurnRepair(label_cost + self.merge, role, (), True, relabelled)]
                if role == state
                else []
            )
            if role in insertions:
                candidates.append(
                    TurnRepair(
                        label_cost + self.insert * len(insertions[role]),
                        role,
                        insertions[role],
                        False,
                        relabelled,
                    )
                )
            if candidates:
                repairs[role] = min(candidates)
        return repairs

    def _fillers(self, state: str) -> dict[str, tuple[str, ...]]:
        """Map each role reachable from ``state`` to the shortest sequence of turns to insert before it."""
        insertions, queue = {}, [(state, ())]
        for current_state, path in queue:
            for role in self.legal.get(current_state, ()):
                if role not in insertions:
                    insertions[role] = path
                    queue.append((role, (*path, role)))
        return insertions


def find_min_cost_path(
    stages: Iterable[Costs], start_state: str, end_state: str
) -> tuple[float, list[str]]:
    """Return the minimum total cost through ``stages`` and its state sequence. Ties go to the state reached first."""
    totals, backpointers = _relax(stages, start_state)
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return totals[end_state], states[::-1]


def _relax(
    stages: Iterable[Costs], start_state: str
) -> tuple[dict[str, float], list[dict[str, str]]]:
    totals, backpointers = {start_state: 0.0}, []
    for stage in stages:
        next_totals, predecessors = {}, {}
        for state, total in totals.items():
            for next_state, cost in stage[state].items():
                if total + cost < next_totals.get(next_state, math.inf):
                    next_totals[next_state], predecessors[next_state] = (
                        total + cost,
                        state,
                    )
        totals = next_totals
        backpointers.append(predecessors)
    return totals, backpointers
