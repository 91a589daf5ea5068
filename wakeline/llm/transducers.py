"""Deterministic weighted transducers that emit one symbol per input symbol. Weights are summed along a path."""

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

Step = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """Transition tables of target state, output and weight, indexed by state and input symbol. The start state is 0."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def reachable(cls, start: Hashable, step: Step, num_symbols: int) -> "Transducer":
        """Tabulate ``step(state, symbol) -> (state, output, weight)`` for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            for symbol in range(num_symbols):
                target, output, weight = step(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], int(output), float(weight)))
        return cls(
            *(
                np.reshape(column, (len(states), num_symbols))
                for column in zip(*arcs, strict=True)
            )
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer equivalent to feeding this one's output into ``other``."""
        targets, outputs, weights = (table.tolist() for table in self)
        other_targets, other_outputs, other_weights = (
            table.tolist() for table in other
        )

        def step(states: tuple[int, int], symbol: int):
            state, other_state = states
            output = outputs[state][symbol]
            weight = weights[state][symbol] + other_weights[other_state][output]
            return (
                (targets[state][symbol], other_targets[other_state][output]),
                other_outputs[other_state][output],
                weight,
            )

        return self.reachable((0, 0), step, self.targets.shape[1])

    def run(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the sequences delimited by ``offsets`` in lockstep and return the output and weight at each position."""
        outputs = np.empty(len(symbols), self.outputs.dtype)
        weights = np.empty(len(symbols))
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(offsets) - 1, int)
        while (active := positions < ends).any():
            positions, ends = positions[active], ends[active]
            arcs = states[active], symbols[positions]
            outputs[positions], weights[positions] = (
                self.outputs[arcs],
                self.weights[arcs],
            )
            positions = positions + 1
            states = self.targets[arcs]
        return outputs, weights
