"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# A transition: (next state, output symbol, weight).
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """Maps each input symbol to a weighted output symbol via ``arcs[state][symbol]``, starting from state 0."""

    alphabet: Sequence[str]
    arcs: list[dict[str, Arc]]

    @staticmethod
    def from_rule(
        alphabet: Sequence[str], start: Hashable, rule: Callable[[Hashable, str], Arc]
    ) -> "Transducer":
        """Build a transducer by evaluating a transition rule on every state reachable from ``start``."""
        state_ids, states, arcs = {start: 0}, [start], []
        while len(arcs) < len(states):
            outgoing_arcs = {}
            for symbol in alphabet:
                next_state, output, weight = rule(states[len(arcs)], symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                outgoing_arcs[symbol] = state_ids[next_state], output, weight
            arcs.append(outgoing_arcs)
        return Transducer(alphabet, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to this transducer's output, multiplying their weights."""

        def compose_arcs(states: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule(self.alphabet, (0, 0), compose_arcs)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
