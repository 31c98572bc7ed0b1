"""Brute-force reference implementations of the process mining algorithms, operating on one trace at a time."""

import heapq
from collections import Counter
from collections.abc import Sequence

from caseweave.mining.nets import PetriNet, Transition


def fire(marking: Sequence[str], transition: Transition) -> tuple[str, ...] | None:
    """Return the sorted marking after firing a transition, or None if the transition isn't enabled."""
    if not set(transition.inputs) <= set(marking):
        return None
    return tuple(
        sorted(
            [
                *(Counter(marking) - Counter(transition.inputs)).elements(),
                *transition.outputs,
            ]
        )
    )


def reachable_markings(net: PetriNet, limit: int) -> set[tuple[str, ...]] | None:
    """Return all reachable markings, or None if there are more than `limit`."""
    markings = [("source",)]
    for marking in markings:
        markings += {fire(marking, transition) for transition in net.transitions} - {
            None,
            *markings,
        }
        if len(markings) > limit:
            return None
    return set(markings)


def best_alignment_cost(net: PetriNet, trace: Sequence[str]) -> tuple[int, int, int]:
    """Return the minimum (cost, silent moves, log moves), using Dijkstra's algorithm over positions and markings."""
    frontier = [(0, 0, 0, 0, ("source",))]
    visited = set()
    sink_has_consumer = any(
        "sink" in transition.inputs for transition in net.transitions
    )
    while True:
        cost, silent_moves, log_moves, index, marking = heapq.heappop(frontier)
        if (index, marking) == (len(trace), ("sink",)):
            return cost, silent_moves, log_moves
        if (index, marking) in visited or (
            marking.count("sink") > 1 and not sink_has_consumer
        ):
            continue
        visited.add((index, marking))
        if index < len(trace):
            heapq.heappush(
                frontier, (cost + 1, silent_moves, log_moves + 1, index + 1, marking)
            )
        for transition in net.transitions:
            next_marking = fire(marking, transition)
            is_silent = transition.label is None
            if next_marking is not None:
                heapq.heappush(
                    frontier,
                    (
                        cost + (not is_silent),
                        silent_moves + is_silent,
                        log_moves,
                        index,
                        next_marking,
                    ),
                )
                if index < len(trace) and trace[index] == transition.label:
                    heapq.heappush(
                        frontier,
                        (cost, silent_moves, log_moves, index + 1, next_marking),
                    )


def replay_tokens(net: PetriNet, trace: Sequence[str]) -> tuple[int, int, int, int]:
    """Replay a trace on a plain net and return the produced, consumed, missing and remaining token counts."""
    transitions_by_label = {
        transition.label: transition for transition in net.transitions
    }
    tokens = ["source"]
    produced = 1
    consumed = 0
    missing = 0
    for transition in [
        *[
            transitions_by_label[label]
            for label in trace
            if label in transitions_by_label
        ],
        Transition(0, None, ("sink",), ()),
    ]:
        for place in transition.inputs:
            consumed += 1
            if place in tokens:
                tokens.remove(place)
            else:
                missing += 1
        tokens += transition.outputs
        produced += len(transition.outputs)
    return produced, consumed, missing, len(tokens)


def edit_distance(trace: Sequence[str], other: Sequence[str]) -> int:
    """Return the Levenshtein distance between two traces."""
    row = list(range(len(other) + 1))
    for activity in trace:
        prev_row, row = row, [row[0] + 1]
        for index, label in enumerate(other):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (activity != label),
                )
            )
    return row[-1]


def leaves(tree) -> list[str]:
    """Return the activities of a process tree, including duplicates."""
    if isinstance(tree, list):
        return [label for child in tree[1:] for label in leaves(child)]
    return [] if tree is None else [tree]


def is_run(tree, trace: Sequence[str]) -> bool:
    """Return whether the process tree can produce the trace. Assumes each activity appears in only one leaf."""
    match tree:
        case ["xor", *children]:
            return any(is_run(child, trace) for child in children)
        case ["and", *children]:
            projections = [
                [activity for activity in trace if activity in alphabet]
                for alphabet in map(leaves, children)
            ]
            return sum(map(len, projections)) == len(trace) and all(
                map(is_run, children, projections)
            )
    return len(trace) in _end_positions(tree, list(trace), {0})


def _end_positions(tree, trace: list[str], starts: set[int]) -> set[int]:
    """Return the trace positions at which a run of the tree can end if it begins at one of `starts`."""
    match tree:
        case None:
            return starts
        case ["xor", *children]:
            return set().union(
                *[_end_positions(child, trace, starts) for child in children]
            )
        case ["seq", *children]:
            for child in children:
                starts = _end_positions(child, trace, starts)
            return starts
        case ["loop", body, *redo_branches]:
            ends = set()
            frontier = _end_positions(body, trace, starts)
            while frontier:
                ends |= frontier
                frontier = (
                    _end_positions(
                        ["seq", ["xor", *redo_branches], body], trace, frontier
                    )
                    - ends
                )
            return ends
        case ["and", *_]:
            spans = [
                (start, end) for start in starts for end in range(start, len(trace) + 1)
            ]
            return {end for start, end in spans if is_run(tree, trace[start:end])}
    return {start + 1 for start in starts if trace[start : start + 1] == [tree]}
