"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over all accepting paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST: ``arcs`` is its transition function and ``final`` gives its final weights."""

    starts: Sequence[Hashable]
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float]

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for left_state, intermediate, left_weight in self.arcs(state[0], symbol):
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (left_state, right_state), output, left_weight * right_weight

        starts = [(left, right) for left in self.starts for right in other.starts]
        return Transducer(
            starts, arcs, lambda state: self.final(state[0]) * other.final(state[1])
        )

    def __or__(self, other: Transducer) -> Transducer:
        """Return the union, which accepts the paths of either transducer."""
        fsts = (self, other)

        def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for next_state, output, weight in fsts[state[0]].arcs(state[1], symbol):
                yield (state[0], next_state), output, weight

        starts = [(i, start) for i, fst in enumerate(fsts) for start in fst.starts]
        return Transducer(starts, arcs, lambda state: fsts[state[0]].final(state[1]))

    def compiled(self) -> Transducer:
        """Return an equivalent transducer with integer states and lazily computed, cached arcs."""
        states = list(self.starts)
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def get_state_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        @cache
        def arcs(state: int, symbol: str) -> list[Arc]:
            outgoing = self.arcs(states[state], symbol)
            return [
                (get_state_id(next_state), output, weight)
                for next_state, output, weight in outgoing
            ]

        return Transducer(
            range(len(states)), arcs, lambda state: self.final(states[state])
        )

    def weigh(self, tokens: Iterable[tuple[str, float]], marker: str) -> float:
        """Compute the total weight of all paths over ``tokens`` with the forward algorithm.

        Tokens are (symbol, weight) pairs. A token's weight applies only on arcs that emit ``marker``.
        """
        forward = dict.fromkeys(self.starts, 1.0)
        for symbol, token_weight in tokens:
            next_forward = defaultdict(float)
            for state, alpha in forward.items():
                for next_state, output, weight in self.arcs(state, symbol):
                    next_forward[next_state] += (
                        alpha * weight * (token_weight if output == marker else 1)
                    )
            forward = next_forward
        return sum(alpha * self.final(state) for state, alpha in forward.items())
