"""A state machine of valid chat turns, and the minimum-cost path through it for a sequence of turns.

A valid conversation is an optional system message followed by alternating user and assistant messages, ending with
an assistant message. The state is the role of the current message.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START, SYSTEM, USER, ASSISTANT, END = STATES = range(5)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

_NEXT_STATES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, END),
    END: (),
}
# Alternative role names used in chat corpora.
_ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


class Transition(NamedTuple):
    """A turn's state transition: either a merge, or a new message after empty ones in the `inserted` roles."""

    cost: float
    inserted: tuple[int, ...] = ()
    is_merge: bool = False


def role_of(label: str | None) -> str | None:
    """Return the canonical role for `label`, ignoring case and surrounding whitespace, or None if unknown."""
    name = (label or "").strip().lower()
    return name if name in ROLES.values() else _ROLE_ALIASES.get(name)


def _find_intermediate_states(state: int, target: int) -> tuple[int, ...] | None:
    """Return the intermediate states on the shortest path from `state` to `target`, or None if it is unreachable."""
    paths = [(state,)]
    for path in paths:
        if target in _NEXT_STATES[path[-1]]:
            return path[1:]
        paths.extend(
            (*path, next_state)
            for next_state in _NEXT_STATES[path[-1]]
            if next_state not in path
        )
    return None


@dataclass(frozen=True)
class RepairCosts:
    """The costs of merging a turn into the current message, inserting an empty message, and changing a turn's role."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3

    @cached_property
    def moves(self) -> list[list[Transition]]:
        """The minimum-cost transition for each pair of states."""

        def find_best_transition(state: int, target: int) -> Transition:
            inserted = _find_intermediate_states(state, target)
            transition = (
                Transition(np.inf)
                if inserted is None
                else Transition(self.insert * len(inserted), inserted)
            )
            return (
                min(transition, Transition(self.merge, is_merge=True))
                if state == target and state in ROLES
                else transition
            )

        return [
            [find_best_transition(state, target) for target in STATES]
            for state in STATES
        ]

    def _step(self, penalties: dict[int, int]) -> np.ndarray:
        return np.array(
            [
                [row[target].cost + penalties.get(target, np.inf) for target in STATES]
                for row in self.moves
            ]
        )

    @cached_property
    def _steps(self) -> dict[str | int | None, np.ndarray]:
        roles = [*ROLES.values(), None]
        cost_matrices = {
            role: self._step(
                {target: self.relabel * (role != ROLES[target]) for target in ROLES}
            )
            for role in roles
        }
        return cost_matrices | {END: self._step({END: 0})}

    def steps(self, roles: Iterable[str | None], is_last: bool) -> list[np.ndarray]:
        """Return a transition cost matrix for each turn, plus one for the end state if `is_last`."""
        return [self._steps[role] for role in [*roles, *[END] * is_last]]


def min_plus_product(cost_matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Combine cost matrices into one using the min-plus matrix product."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


def min_cost_path(
    cost_matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost (Viterbi) state sequence, including both endpoints. Ties go to the lower state."""
    costs = np.where(np.array(STATES) == start_state, 0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        path_costs = costs[:, None] + matrix
        costs = path_costs.min(axis=0)
        backpointers.append(path_costs.argmin(axis=0))
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]
