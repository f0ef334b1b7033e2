"""Deterministic weighted transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and the weight added to the path.

    Weights can be any type that supports addition, such as numbers or tuples of findings.
    """

    state: Hashable
    output: Hashable
    weight: float | tuple = ()


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps (state, symbol) to an arc."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output to ``other``. Weights add."""
        first_arc = cache(self.arc)
        second_arc = cache(other.arc)

        def composed_arc(states, symbol):
            first = first_arc(states[0], symbol)
            second = second_arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight + second.weight
            )

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(
        self, alphabet: Iterable[Hashable]
    ) -> list[list[tuple[int, float | tuple]]]:
        """Build a table of (next state, weight) by reachable state (numbered from 0) and symbol."""
        alphabet = list(alphabet)
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        # Intern equal entries to keep the table small.
        intern_entry = cache(lambda *entry: entry)
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append(
                [intern_entry(state_ids[arc.state], arc.weight) for arc in arcs]
            )
        return table
