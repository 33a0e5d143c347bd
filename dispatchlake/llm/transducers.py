"""Weighted finite-state transducers over short symbols, and their composition."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# From a state, for a symbol read: (symbol written, weight, next state).
Arcs = dict[tuple[int, str], list[tuple[str, float, int]]]


@dataclass(frozen=True)
class Transducer:
    """A machine that starts in state 0, reads one symbol for each arc and writes one.

    A path weighs the product of its arcs and of the weight with which its last state ends. The
    weight of an input is the sum over its paths.
    """

    arcs: Arcs
    ends: Mapping[int, float]

    @classmethod
    def of(cls, arcs: Iterable[tuple[int, str, str, float, int]], ends: Mapping[int, float]) -> Transducer:
        """From arcs (state, symbols read, symbol written, weight, next state). ``=`` writes what was read."""
        found: Arcs = defaultdict(list)
        for state, read, written, weight, after in arcs:
            for symbol in read:
                found[state, symbol].append((symbol if written == "=" else written, weight, after))
        return cls(dict(found), dict(ends))

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        numbers, arcs, ends = {(0, 0): 0}, {}, {}
        todo = [(0, 0)]
        for pair in todo:
            a, b = pair
            if a in self.ends and b in other.ends:
                ends[numbers[pair]] = self.ends[a] * other.ends[b]
            for (state, symbol), own in self.arcs.items():
                if state != a:
                    continue
                joined = [
                    (last, weight * more, (after, following))
                    for written, weight, after in own
                    for last, more, following in other.arcs.get((b, written), ())
                ]
                for *_, reached in joined:
                    if reached not in numbers:
                        numbers[reached] = len(numbers)
                        todo.append(reached)
                if joined:
                    arcs[numbers[pair], symbol] = [(last, weight, numbers[reached]) for last, weight, reached in joined]
        return Transducer(arcs, ends)

    def weight(self, symbols: Iterable[str]) -> float:
        """Total weight of the input."""
        states = {0: 1.0}
        for symbol in symbols:
            following: dict[int, float] = defaultdict(float)
            for state, so_far in states.items():
                for _, weight, after in self.arcs.get((state, symbol), ()):
                    following[after] += so_far * weight
            states = following
        return sum(so_far * self.ends.get(state, 0.0) for state, so_far in states.items())
