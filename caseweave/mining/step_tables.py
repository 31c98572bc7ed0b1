"""Lookup tables of the state changes an event can cause in a net, computed lazily and cached in each task."""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from caseweave.mining.markings import Marking, StubbornSetSearcher, Weight
from caseweave.mining.nets import PetriNet, Transition


class Step(NamedTuple):
    """A sequence of model moves followed by a matched event ('sync'), a skipped event ('log') or the trace's 'end'.

    For a skipped event, `transition` is the transition with that label that is missing the fewest tokens, or None
    if the net doesn't have the label.
    """

    kind: str
    model_moves: tuple[Transition, ...] = ()
    transition: Transition | None = None
    n_allowed: int = -1


@dataclass(frozen=True)
class WalkMode:
    """The search strategy for walking a trace through a net.

    'fit' must match every event, with only silent moves in between. 'align' may also skip events and visible
    transitions, up to `max_cost`. 'greedy' takes the cheapest matching step or else skips the event, and 'forced'
    always skips, so both always reach the end of the trace. 'prefix' tracks all markings consistent with the events
    so far and counts the labels they enable.
    """

    name: str
    max_cost: float = np.inf


class StepTable:
    """Caches the candidate steps for each (state, symbol) as an index range into `steps`, `target` and `weight`.

    The symbols are the net's labels, then one for any unknown label, then one for the end of the trace. A trace
    starts in state 0 and returns there at its end. Weights compare lexicographically by cost, silent moves and log
    moves. With `by_activity`, remaining ties are broken by per-label log moves and then per-label model moves.
    """

    def __init__(self, net: PetriNet, mode: str, by_activity: bool = False):
        self.net = net
        self.labels = net.labels
        self.mode = mode
        self._searcher = StubbornSetSearcher(
            net, may_stop_anywhere=mode == "prefix", is_finite=mode == "align"
        )
        self._labelled = [
            [transition for transition in net.transitions if transition.label == label]
            for label in self.labels
        ]
        self._nothing = (0,) * (3 + 2 * len(self.labels) * by_activity)
        self._prices = {
            transition: self._weight(1)
            for transition in net.transitions
            if transition.label is None
        }
        if mode == "align":
            for symbol, transitions in enumerate(self._labelled):
                self._prices |= dict.fromkeys(
                    transitions, self._weight(0, 3 + len(self.labels) + symbol)
                )
        self._states = []
        self._numbers = {}
        self._successors = {}
        self._number(
            (self._searcher.initial,) if mode == "prefix" else self._searcher.initial
        )
        self.steps: list[Step] = []
        self.target, self.weight = np.empty(0, np.int64), np.empty(
            (0, len(self._nothing)), np.int64
        )
        self._ranges = np.empty((0, 2), np.int64)

    def name_of(self, state: int) -> str:
        """Serialize a state to a string that can be shared across tasks."""
        return json.dumps(self._states[state]) if state else ""

    def state_named(self, name: str) -> int:
        """Deserialize a string from `name_of` into this table's state ID."""
        if not name:
            return 0
        return self._number(
            tuple(
                tuple(part) if isinstance(part, list) else part
                for part in json.loads(name)
            )
        )

    def shortest_run(self) -> int:
        """Return the cost of the empty trace, which in 'align' mode is the fewest visible transitions in any run."""
        first_step, _ = self.options(np.array([0]), np.array([len(self.labels) + 1]))
        return int(self.weight[first_step[0], 0])

    def options(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first step and the number of steps for each (state, symbol) pair."""
        n_symbols = len(self.labels) + 2
        if (n_new := len(self._states) * n_symbols - len(self._ranges)) > 0:
            self._ranges = np.vstack(
                [self._ranges, np.full((n_new + len(self._ranges), 2), -1)]
            )
        cells = states * n_symbols + symbols
        ranges = self._ranges.take(cells, axis=0)
        if (uncached := cells[ranges[:, 0] < 0]).size:
            new_options = []
            for cell in sorted(set(uncached.tolist())):
                state, symbol = divmod(cell, n_symbols)
                cell_options = (
                    self._follow if self.mode == "prefix" else self._expand
                )(self._states[state], symbol)
                self._ranges[cell] = len(self.steps) + len(new_options), len(
                    cell_options
                )
                new_options += cell_options
            if new_options:
                targets, weights, steps = zip(*new_options)
                self.target = np.concatenate(
                    [self.target, [self._number(target) for target in targets]]
                )
                self.weight = np.vstack([self.weight, weights])
                self.steps += steps
            ranges = self._ranges.take(cells, axis=0)
        return ranges[:, 0], ranges[:, 1]

    def _number(self, state: tuple) -> int:
        if self._numbers.setdefault(state, len(self._states)) == len(self._states):
            self._states.append(state)
        return self._numbers[state]

    def _weight(self, *indices: int) -> Weight:
        return tuple(int(index in indices) for index in range(len(self._nothing)))

    def _matches(
        self, marking: Marking, symbol: int
    ) -> list[tuple[Marking, Weight, Step]]:
        return [
            (next_marking, weight, Step("sync", moves, transition))
            for transition in self._labelled[symbol]
            for enabling_marking, weight, moves in self._searcher.ways(
                marking, transition, self._prices, self._nothing
            )
            if (next_marking := self._searcher.fire(enabling_marking, transition))
        ]

    def _expand(
        self, marking: Marking, symbol: int
    ) -> list[tuple[Marking, Weight, Step]]:
        searcher = self._searcher
        always_advances = self.mode in ("greedy", "forced")
        # Every walk skips events whose label is not in the net, so they can have zero weight.
        if symbol == len(self.labels):
            return [(marking, self._nothing, Step("log"))]
        if symbol > len(self.labels):
            for _, weight, moves in searcher.ways(
                marking, None, self._prices, self._nothing
            ):
                return [(searcher.initial, weight, Step("end", moves))]
            return [(searcher.initial, self._nothing, Step("end"))] * always_advances
        closest_transition = min(
            self._labelled[symbol],
            key=lambda transition: len(searcher.lacking(marking, transition)),
        )
        options = [] if self.mode == "forced" else self._matches(marking, symbol)
        if self.mode != "fit":
            options.append(
                (
                    marking,
                    self._weight(0, 2, 3 + symbol),
                    Step("log", (), closest_transition),
                )
            )
        best_by_target = {}
        for option in sorted(options, key=lambda option: option[1]):
            best_by_target.setdefault(option[0], option)
        return list(best_by_target.values())[: 1 if always_advances else None]

    def _follow(
        self, markings: tuple[Marking, ...], symbol: int
    ) -> list[tuple[tuple, Weight, Step]]:
        if symbol > len(self.labels):
            return [(self._states[0], self._nothing, Step("end"))]
        if markings not in self._successors:
            self._successors[markings] = [
                tuple(
                    sorted(
                        {
                            next_marking
                            for marking in markings
                            for next_marking, _, _ in self._matches(marking, label)
                        }
                    )
                )
                for label in range(len(self.labels))
            ] + [()]
        successors = self._successors[markings]
        n_allowed = sum(map(bool, successors)) if markings else -1
        return [
            (
                successors[symbol],
                self._nothing,
                Step("sync" if successors[symbol] else "log", n_allowed=n_allowed),
            )
        ]
