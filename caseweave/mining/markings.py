"""Petri net state-space searches for conformance checking. They avoid enumerating markings irrelevant to a trace."""

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from operator import add, ge
from typing import NamedTuple

from caseweave.mining.nets import SINK, SOURCE, PetriNet, Transition

# Token counts in `PetriNet.places` order: 'source' first, then 'sink'. Infinity (omega) means arbitrarily many tokens.
Marking = tuple[float, ...]
Weight = tuple[int, ...]


class StubbornSetSearcher:
    """Finds firing sequences that enable a transition or reach the final marking.

    Only transitions relevant to the goal are explored (stubborn sets; Valmari, 1991). The rest can be deferred,
    which avoids enumerating every interleaving of parallel branches. With `may_stop_anywhere`, the final marking
    need not stay reachable. With `is_finite`, markings that cannot reach it are detected and pruned.
    """

    def __init__(
        self, net: PetriNet, may_stop_anywhere: bool = False, is_finite: bool = False
    ):
        places = net.places
        self.initial, self.final = (
            tuple(int(place == marked) for place in places) for marked in (SOURCE, SINK)
        )
        self._may_stop_anywhere, self._is_finite, self._finishes = (
            may_stop_anywhere,
            is_finite,
            {self.final: True},
        )
        self._needs = {
            t: [places.index(place) for place in t.inputs] for t in net.transitions
        }
        self._effects = {
            t: [(place in t.outputs) - (place in t.inputs) for place in places]
            for t in self._needs
        }
        self._takers = [
            [t for t in net.transitions if place in t.inputs] for place in places
        ]
        self._fillers = [
            [t for t in net.transitions if place in t.outputs] for place in places
        ]
        self._traps = [
            place
            for place, consumers in enumerate(self._takers)
            if not consumers and not may_stop_anywhere
        ]

    def lacking(self, marking: Marking, transition: Transition) -> list[int]:
        """Return the indices of the transition's empty input places."""
        return [place for place in self._needs[transition] if not marking[place]]

    def fire(self, marking: Marking, transition: Transition) -> Marking | None:
        """Return the successor marking, or None if the final marking is known to be unreachable from it."""
        successor = self._next(marking, transition)
        return (
            successor
            if successor and (not self._is_finite or self.can_finish(successor))
            else None
        )

    def _next(self, marking: Marking, transition: Transition) -> Marking | None:
        """Return the successor marking, or None if it leaves surplus tokens on a place with no consumers."""
        successor = tuple(map(add, marking, self._effects[transition]))
        return (
            None
            if any(successor[trap] > self.final[trap] for trap in self._traps)
            else successor
        )

    def can_finish(self, start: Marking) -> bool:
        """Check if the final marking is reachable. Caches the path's markings on success, all visited on failure."""
        parents, stack = {start: None}, [start]
        while stack:
            marking = stack.pop()
            if self._finishes.get(marking):
                while marking := parents[marking]:
                    self._finishes[marking] = True
                return True
            for transition in (
                []
                if marking in self._finishes
                else self._relevant(marking, None, self._needs)
            ):
                if (
                    successor := self._next(marking, transition)
                ) and successor not in parents:
                    parents[successor] = marking
                    stack.append(successor)
        self._finishes.update(dict.fromkeys(parents, False))
        return False

    def ways(
        self,
        start: Marking,
        goal: Transition | None,
        costs: dict[Transition, Weight],
        zero_cost: Weight,
    ) -> Iterator[tuple[Marking, Weight, tuple[Transition, ...]]]:
        """Yield (marking, cost, moves), cheapest first, where moves in `costs` enable `goal` (if None, end the run)."""
        tiebreaker, visited = count(), set()
        frontier = [(zero_cost, next(tiebreaker), (start,), ())]
        while frontier:
            cost, _, path, moves = heappop(frontier)
            if (marking := path[-1]) in visited:
                continue
            visited.add(marking)
            if (
                marking == self.final
                if goal is None
                else not self.lacking(marking, goal)
            ):
                yield marking, cost, moves
            for transition in self._relevant(marking, goal, costs):
                if (successor := self.fire(marking, transition)) and (
                    successor := self._limit_growth(successor, path)
                ):
                    total_cost = tuple(map(add, cost, costs[transition]))
                    heappush(
                        frontier,
                        (
                            total_cost,
                            next(tiebreaker),
                            (*path, successor),
                            (*moves, transition),
                        ),
                    )

    def _limit_growth(
        self, marking: Marking, path: tuple[Marking, ...]
    ) -> Marking | None:
        """Bound moves that only add tokens, since they can repeat forever.

        With `may_stop_anywhere`, growing places are set to infinity. Otherwise such moves must mark an empty place.
        """
        for ancestor in path:
            if marking != ancestor and all(map(ge, marking, ancestor)):
                if self._may_stop_anywhere:
                    marking = tuple(
                        math.inf if curr > prev else curr
                        for curr, prev in zip(marking, ancestor)
                    )
                elif all(prev or not curr for curr, prev in zip(marking, ancestor)):
                    return None
        return marking

    def _relevant(
        self, marking: Marking, goal: Transition | None, allowed: dict
    ) -> list[Transition]:
        """Return the enabled, allowed transitions in the stubborn set for `goal`.

        An enabled transition adds those in conflict with it. A disabled one adds the producers of an empty input place.
        """
        surplus_places = [
            place for place, tokens in enumerate(marking) if tokens > self.final[place]
        ]
        seeds = self._takers[surplus_places[0]] if surplus_places else self._fillers[1]
        worklist = [goal] if goal else [t for t in seeds if t in allowed]
        seen, enabled = set(worklist), []
        for transition in worklist:
            if empty_inputs := self.lacking(marking, transition):
                candidates = self._fillers[empty_inputs[0]]
            else:
                candidates = [
                    consumer
                    for place in self._needs[transition]
                    for consumer in self._takers[place]
                ]
                enabled.append(transition)
            unseen = [
                t for t in dict.fromkeys(candidates) if t in allowed and t not in seen
            ]
            seen.update(unseen)
            worklist += unseen
        return [transition for transition in enabled if transition in allowed]


class NetDiagnosis(NamedTuple):
    """`status` is 'unbounded' if any place other than the sink is unbounded, otherwise 'no_run' or 'aligned'."""

    status: str
    floods_sink: bool


def diagnose_net(net: PetriNet) -> NetDiagnosis:
    """Determine whether traces can be aligned with a net of any size."""
    is_sink_unbounded = False
    for sink_tokens, *other_tokens in explore_coverability(net):
        is_sink_unbounded |= sink_tokens == math.inf
        if math.inf in other_tokens:
            return NetDiagnosis("unbounded", is_sink_unbounded)
    searcher = StubbornSetSearcher(net)
    return NetDiagnosis(
        "aligned" if searcher.can_finish(searcher.initial) else "no_run",
        is_sink_unbounded,
    )


def explore_coverability(net: PetriNet) -> Iterator[Marking]:
    """Yield the markings of a coverability search (Karp and Miller, 1969) on the reduced net. The sink is index 0."""
    reduced_net = sorted(_reduce_net(net))
    places = [
        SINK,
        *{SOURCE, *[place for sides in reduced_net for side in sides for place in side]}
        - {SINK},
    ]
    preconditions = [
        [inputs.count(place) for place in places] for inputs, _ in reduced_net
    ]
    effects = [
        [outputs.count(place) - inputs.count(place) for place in places]
        for inputs, outputs in reduced_net
    ]
    start = tuple(int(place == SOURCE) for place in places)
    parents, queue = {start: None}, [start]
    for marking in queue:
        for effect in [
            effect
            for required, effect in zip(preconditions, effects)
            if all(map(ge, marking, required))
        ]:
            successor, ancestor = tuple(map(add, marking, effect)), marking
            while ancestor and successor not in parents:
                if all(map(ge, successor, ancestor)):
                    successor = tuple(
                        math.inf if curr > prev else curr
                        for curr, prev in zip(successor, ancestor)
                    )
                ancestor = parents[ancestor]
            if successor not in parents:
                parents[successor] = marking
                queue.append(successor)
                yield successor


def can_be_aligned(net: PetriNet) -> bool:
    """Check whether the net is bounded and can reach its final marking."""
    return diagnose_net(net) == ("aligned", False)


def _reduce_net(net: PetriNet) -> set[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Return the (inputs, outputs) of a reduced net that is bounded if and only if `net` is (Murata, 1989).

    Sequences, choices, loops and parallel blocks collapse, so a net built from a process tree reduces almost entirely.
    """
    arcs = {
        (tuple(sorted(t.inputs)), tuple(sorted(t.outputs))) for t in net.transitions
    }
    while True:
        arcs = sorted(arc for arc in arcs if arc[0] != arc[1])
        inner_places = {place for sides in arcs for side in sides for place in side} - {
            SOURCE,
            SINK,
        }
        consumer_counts = Counter(place for inputs, _ in arcs for place in inputs)
        # Replace a place that has a single consumer with that consumer's outputs. Deduplicate places with identical arcs.
        replacements = [
            (inputs[0], outputs)
            for inputs, outputs in arcs
            if len(inputs) == 1
            and inputs[0] in inner_places
            and consumer_counts[inputs[0]] == 1
            if inputs[0] not in outputs and set(outputs) - {SINK}
        ]
        if not replacements:
            unique_places = {
                tuple(side.count(place) for sides in arcs for side in sides): place
                for place in sorted(inner_places)
            }
            replacements = [
                (place, ())
                for place in sorted(inner_places - set(unique_places.values()))
            ]
        if not replacements:
            return set(arcs)
        old, new = replacements[0]
        arcs = {
            (_substitute_place(inputs, old, new), _substitute_place(outputs, old, new))
            for inputs, outputs in arcs
        }


def _substitute_place(
    places: tuple[str, ...], old: str, new: tuple[str, ...]
) -> tuple[str, ...]:
    if old not in places:
        return places
    return tuple(
        sorted([place for place in places if place != old] + [*new] * places.count(old))
    )
