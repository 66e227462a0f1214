"""Weighted finite-state transducers over the sum-product semiring.

See Mohri, Pereira and Riley, "Weighted Finite-State Transducers in Speech Recognition" (2002).
Every arc has exactly one input and one output symbol, so composition needs no epsilon filter.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with transitions in ``arcs[state][symbol]`` and final weights in `final`.

    States are numbered from 0, which is the start state.
    """

    arcs: list[list[list[Arc]]]
    final: list[float]

    @classmethod
    def explore(
        cls,
        n_symbols: int,
        start: Hashable,
        get_arcs: Callable[[Hashable, int], Iterable[Arc]],
        get_final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from `start` via `get_arcs`."""
        states, state_ids, arcs = [start], {start: 0}, []

        def register_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            arcs_by_symbol = (get_arcs(state, symbol) for symbol in range(n_symbols))
            arcs.append(
                [
                    [(register_state(dst), int(out), w) for dst, out, w in group]
                    for group in arcs_by_symbol
                ]
            )
        return cls(arcs, [float(get_final_weight(state)) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, feeding it this transducer's output and multiplying the weights."""

        def get_arcs(state_pair: tuple[int, int], symbol: int) -> Iterable[Arc]:
            for left_state, left_output, left_weight in self.arcs[state_pair[0]][
                symbol
            ]:
                for right_state, output, right_weight in other.arcs[state_pair[1]][
                    left_output
                ]:
                    yield (left_state, right_state), output, left_weight * right_weight

        def get_final_weight(state_pair: tuple[int, int]) -> float:
            return self.final[state_pair[0]] * other.final[state_pair[1]]

        return Transducer.explore(len(self.arcs[0]), (0, 0), get_arcs, get_final_weight)

    def total_weight(
        self, symbols: Sequence[int], factors: Sequence[float], marker: int
    ) -> float:
        """Return the total weight of all paths with input `symbols`.

        Wherever a path outputs `marker`, its weight is also multiplied by that position's factor.
        """
        forward_weights = {0: 1.0}
        for symbol, factor in zip(symbols, factors):
            next_weights: dict[int, float] = {}
            for state, state_weight in forward_weights.items():
                for dst, output, weight in self.arcs[state][symbol]:
                    weight *= (
                        state_weight * factor if output == marker else state_weight
                    )
                    next_weights[dst] = next_weights.get(dst, 0.0) + weight
            forward_weights = next_weights
        return sum(
            weight * self.final[state] for state, weight in forward_weights.items()
        )
