"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

# The transition for an input symbol: (next state, output symbol, weight).
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with transition table `arcs[state][symbol]`. State 0 is initial, and every state is final."""

    arcs: Sequence[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        initial_state: Hashable,
        rule: Callable[[Hashable, str], Arc],
    ) -> Self:
        """Build a transducer by evaluating `rule` on every state reachable from `initial_state`."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                target, output, weight = rule(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs[-1][symbol] = state_ids[target], output, weight
        return cls(arcs)

    def then(self, second: Self) -> Self:
        """Return the composition that applies `second` to this transducer's output, multiplying the weights."""

        def compose_arcs(state_pair: tuple[int, int], symbol: str) -> Arc:
            first_target, intermediate, first_weight = self.arcs[state_pair[0]][symbol]
            second_target, output, second_weight = second.arcs[state_pair[1]][
                intermediate
            ]
            return (first_target, second_target), output, first_weight * second_weight

        return self.from_rule(tuple(self.arcs[0]), (0, 0), compose_arcs)

    def transduce(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
