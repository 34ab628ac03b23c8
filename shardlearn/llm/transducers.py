"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are summed along a path and maximised across paths, so they can be interpreted as log-odds.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# A transition as (output symbol, weight, next state).
Arc = tuple[Hashable, float, Hashable]
# The candidate (symbol, weight) pairs for one input position.
Readings = Sequence[tuple[Hashable, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer with start state 0. ``finals`` holds each state's final weight, or None if it is non-accepting."""

    arcs: list[dict[Hashable, list[Arc]]]
    finals: list[float | None]

    @classmethod
    def from_rules(
        cls,
        alphabet: Iterable[Hashable],
        start: Hashable,
        transitions: Callable[[Hashable, Hashable], Iterable[Arc]],
        final_weight: Callable[[Hashable], float | None] = lambda state: 0.0,
    ) -> Transducer:
        """Build a transducer from all reachable states. ``transitions`` returns the arcs for a state and symbol."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_state_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            arcs.append(
                {
                    symbol: [
                        (out, weight, get_state_id(dest))
                        for out, weight, dest in transitions(state, symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transitions(state: tuple[int, int], symbol: Hashable) -> Iterable[Arc]:
            for intermediate, weight, dest in self.arcs[state[0]][symbol]:
                for out, other_weight, other_dest in other.arcs[state[1]][intermediate]:
                    yield out, weight + other_weight, (dest, other_dest)

        def final_weight(state: tuple[int, int]) -> float | None:
            weights = self.finals[state[0]], other.finals[state[1]]
            return None if None in weights else sum(weights)

        return Transducer.from_rules(self.arcs[0], (0, 0), transitions, final_weight)

    def best_weight(self, lattice: Iterable[Readings]) -> float | None:
        """Return the maximum weight of an accepting path through the lattice (Viterbi), or None if there is none."""
        scores = {0: 0.0}
        for candidates in lattice:
            next_scores: dict[int, float] = {}
            for state, path_weight in scores.items():
                for symbol, input_weight in candidates:
                    for _, weight, dest in self.arcs[state][symbol]:
                        total = path_weight + input_weight + weight
                        if dest not in next_scores or total > next_scores[dest]:
                            next_scores[dest] = total
            scores = next_scores
        final_scores = (
            total + self.finals[state]
            for state, total in scores.items()
            if self.finals[state] is not None
        )
        return max(final_scores, default=None)
