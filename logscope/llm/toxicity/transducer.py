"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition weighted by a product of named factors, whose values can be fitted later."""

    state: Hashable
    output: int
    factors: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps (state, symbol) to an arc."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def compose(self, other: Self) -> Self:
        """Return a transducer that feeds this one's output to other and multiplies the weights."""

        def transition(states: tuple, symbol: int) -> Arc:
            inner = self.arc(states[0], symbol)
            outer = other.arc(states[1], inner.output)
            return Arc(
                (inner.state, outer.state), outer.output, inner.factors + outer.factors
            )

        return Transducer((self.start, other.start), transition)

    def table(self, alphabet: Iterable[int]) -> list[list[Arc]]:
        """Return the arcs of all reachable states as table[state][symbol]. The start state is 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            rows.append([arc._replace(state=state_ids[arc.state]) for arc in arcs])
        return rows
