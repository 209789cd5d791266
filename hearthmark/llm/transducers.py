"""Composable deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as ``arcs[state][symbol]``. State 0 is the initial state, and every state is final."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        initial_state: Hashable,
        transition: Callable[[Hashable, str], Arc],
    ) -> Self:
        """Build the transition table by enumerating the states reachable from ``initial_state`` via ``transition``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                arc = transition(state, symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                arcs[-1][symbol] = arc._replace(state=state_ids[arc.state])
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output to ``other``, multiplying their weights."""

        def transition(states: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.explore(list(self.arcs[0]), (0, 0), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[Arc]:
        arc = Arc(0, "")
        for symbol in symbols:
            arc = self.arcs[arc.state][symbol]
            yield arc
