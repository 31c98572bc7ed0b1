"""Graph algorithms for the activity graph of a single process."""

from collections.abc import Callable, Hashable, Iterable, Iterator


def find_reachable(
    start: Hashable, vertices: Iterable, has_edge: Callable[[Hashable, Hashable], bool]
) -> set:
    """Return the vertices reachable from `start`, including `start` itself."""
    unvisited, visited = set(vertices) - {start}, [start]
    for current in visited:
        successors = {vertex for vertex in unvisited if has_edge(current, vertex)}
        unvisited -= successors
        visited += successors
    return set(visited)


def find_connected_components(
    vertices: Iterable, has_edge: Callable[[Hashable, Hashable], bool]
) -> list[set]:
    """Return the connected components, ordered by their smallest vertex. `has_edge` must be symmetric."""
    remaining, components = set(vertices), []
    while remaining:
        components.append(find_reachable(min(remaining), remaining, has_edge))
        remaining -= components[-1]
    return components


def find_maximal_cliques(
    neighbours: dict[Hashable, set], clique: frozenset, candidates: set, excluded: set
) -> Iterator[frozenset]:
    """Yield each maximal clique that extends `clique` with `candidates` and no `excluded` vertex (Bron-Kerbosch)."""
    if not candidates:
        if not excluded:
            yield clique
        return
    pivot = max(
        candidates | excluded, key=lambda vertex: len(neighbours[vertex] & candidates)
    )
    for vertex in candidates - neighbours[pivot]:
        adjacent = neighbours[vertex]
        yield from find_maximal_cliques(
            neighbours, clique | {vertex}, candidates & adjacent, excluded & adjacent
        )
        candidates, excluded = candidates - {vertex}, excluded | {vertex}
