"""Convert a process tree's node table to JSON or to a Petri net."""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

from pyspark.sql import DataFrame

from caseweave.mining.nets import SINK, SOURCE, TRANSITION_SCHEMA
from caseweave.operators.small_groups import apply_per_group

NODE_COLUMNS = ("position", "node", "parent", "operator", "label", "is_cut")

# A label, None for a silent step, or [operator, children...]. A loop's first child is its body.
Tree = str | None | list


def tree_to_json(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per process with `n_activities`, the `root_cut` operator (or 'none') and the `tree` as JSON."""
    return apply_per_group(
        nodes.select(*by, *NODE_COLUMNS),
        by,
        _summarize_tree,
        "n_activities long, root_cut string, tree string",
    )


def tree_to_net(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each process's tree to the transition table of a sound net that accepts exactly the same traces."""
    return apply_per_group(
        nodes.select(*by, *NODE_COLUMNS), by, _build_transitions, TRANSITION_SCHEMA
    )


def _build_nested_tree(rows: list[tuple]) -> Tree:
    """Build a nested tree, flattening choice, sequence and parallel nodes into a parent with the same operator."""
    children = defaultdict(list)
    for _, node, parent, operator, label, _ in rows:
        children[parent].append((node, operator, label))

    def build_subtrees(
        parent: str | None, parent_operator: str | None
    ) -> Iterator[Tree]:
        for node, operator, label in children[parent]:
            if operator is None:
                yield label
            elif operator == parent_operator != "loop":
                yield from build_subtrees(node, operator)
            else:
                yield [operator, *build_subtrees(node, operator)]

    return next(build_subtrees(None, None), None)


def _summarize_tree(rows: list[tuple]) -> list[tuple]:
    n_activities = sum(label is not None for *_, label, _ in rows)
    root_cuts = [
        operator
        for _, _, parent, operator, _, is_cut in rows
        if parent is None and is_cut
    ]
    return [
        (
            n_activities,
            root_cuts[0] if root_cuts else "none",
            json.dumps(_build_nested_tree(rows), ensure_ascii=False),
        )
    ]


def _build_transitions(rows: list[tuple]) -> list[tuple]:
    place_ids = (f"p{number}" for number in count(1))
    return [
        (number, *transition)
        for number, transition in enumerate(
            _subtree_to_transitions(_build_nested_tree(rows), SOURCE, SINK, place_ids),
            start=1,
        )
    ]


def _subtree_to_transitions(
    tree: Tree, start: str, end: str, place_ids: Iterator[str]
) -> Iterator[tuple]:
    """Yield the (label, inputs, outputs) transitions that move one token from `start` to `end`."""
    match tree:
        case ["xor", *children]:
            blocks = [(child, start, end) for child in children]
        case ["seq", *children]:
            places = [start, *[next(place_ids) for _ in children[1:]], end]
            blocks = [
                (child, *endpoints)
                for child, endpoints in zip(children, pairwise(places))
            ]
        case ["loop", body, *redo_branches]:
            body_start = next(place_ids)
            body_end = next(place_ids)
            blocks = [
                (None, start, body_start),
                (body, body_start, body_end),
                *[(redo, body_end, body_start) for redo in redo_branches],
                (None, body_end, end),
            ]
        case ["and", *children]:
            blocks = [_build_parallel_block(child, place_ids) for child in children]
            yield None, [start], [branch_start for _, branch_start, _ in blocks]
            yield None, [branch_end for _, _, branch_end in blocks], [end]
        case label:
            blocks = []
            yield label, [start], [end]
    for block in blocks:
        yield from _subtree_to_transitions(*block, place_ids)


def _build_parallel_block(
    branch: Tree, place_ids: Iterator[str]
) -> tuple[Tree, str, str]:
    """Return the (subtree, start place, end place) of a parallel branch.

    A branch that repeats zero or more times loops on a single place, which keeps the net's state space small.
    """
    match branch:
        case ["xor", None, ["loop", body, None]]:
            place = next(place_ids)
            return body, place, place
    return branch, next(place_ids), next(place_ids)
