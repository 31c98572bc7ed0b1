"""Cut detection on directly-follows graphs for the inductive miner (Leemans, Fahland and van der Aalst, 2013).

A graph is a set of edges between single-character activities. `TRACE_BOUNDARY` marks the start and end of a trace.
"""

from caseweave.mining.graphs import find_connected_components, find_reachable

TRACE_BOUNDARY = "|"

Edges = set[tuple[str, str]]


def get_activities(edges: Edges) -> set[str]:
    """Return the activities in a graph."""
    return {activity for edge in edges for activity in edge} - {TRACE_BOUNDARY}


def get_start_end_activities(edges: Edges) -> tuple[set[str], set[str]]:
    """Return the start activities and the end activities of a graph."""
    return {b for a, b in edges if a == TRACE_BOUNDARY} - {TRACE_BOUNDARY}, {
        a for a, b in edges if b == TRACE_BOUNDARY
    } - {TRACE_BOUNDARY}


def find_cut(edges: Edges) -> tuple[str, list[set[str]]] | None:
    """Return the first operator that cuts the graph and its finest partition of the activities, or None."""
    for operator, cut_fn in {
        "xor": _find_choice_cut,
        "seq": _find_sequence_cut,
        "and": _find_parallel_cut,
        "loop": _find_loop_cut,
    }.items():
        parts = cut_fn(edges, get_activities(edges))
        if len(parts) > 1:
            return operator, parts
    return None


def _find_choice_cut(edges: Edges, activities: set[str]) -> list[set[str]]:
    """Partition the activities so that no edge connects two parts."""
    return find_connected_components(
        activities, lambda a, b: (a, b) in edges or (b, a) in edges
    )


def _find_sequence_cut(edges: Edges, activities: set[str]) -> list[set[str]]:
    """Partition the activities so that each part reaches all later parts and no earlier part."""
    reachable = {
        start: find_reachable(start, activities, lambda a, b: (a, b) in edges)
        for start in activities
    }
    parts = find_connected_components(
        activities, lambda a, b: (b in reachable[a]) == (a in reachable[b])
    )
    return sorted(parts, key=lambda part: -len(reachable[min(part)]))


def _find_parallel_cut(edges: Edges, activities: set[str]) -> list[set[str]]:
    """Partition the activities so that parts are fully connected both ways and each has a start and an end activity."""
    starts, ends = get_start_end_activities(edges)
    components = find_connected_components(
        activities, lambda a, b: (a, b) not in edges or (b, a) not in edges
    )
    start_only = [
        component
        for component in components
        if component & starts and not component & ends
    ]
    end_only = [
        component
        for component in components
        if component & ends and not component & starts
    ]
    parts = [
        component for component in components if component & starts and component & ends
    ]
    parts += [
        start_part | end_part for start_part, end_part in zip(start_only, end_only)
    ]
    return [*parts[:-1], activities.difference(*parts[:-1])]


def _find_loop_cut(edges: Edges, activities: set[str]) -> list[set[str]]:
    """Return the loop body, then the redo parts, each entered from exactly the end activities and exiting to exactly the starts."""
    starts, ends = get_start_end_activities(edges)
    endpoints = starts | ends

    def is_valid_redo_activity(activity: str) -> bool:
        predecessors = {other for other in endpoints if (other, activity) in edges}
        successors = {other for other in endpoints if (activity, other) in edges}
        return predecessors in (set(), ends) and successors in (set(), starts)

    redo_parts = [
        part
        for part in _find_choice_cut(edges, activities - endpoints)
        if all(map(is_valid_redo_activity, part))
    ]
    return [activities.difference(*redo_parts), *redo_parts]
