"""The alpha miner (van der Aalst, Weijters and Maruster, 2004).

`by` lists the columns that identify a process; each process is mined independently. Events are first aggregated
into the distinct edges of each process, and later steps use only those.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr

from caseweave.functions.numbers import total
from caseweave.mining.graphs import find_maximal_cliques
from caseweave.mining.nets import SINK, SOURCE, TRANSITION_SCHEMA
from caseweave.operators.event_log import EventLog
from caseweave.operators.process_map import EDGE_COLUMNS, IS_STEP, edge_counts
from caseweave.operators.reports import union_all
from caseweave.operators.small_groups import apply_per_group
from caseweave.sources.storage import materialize


def compute_footprint(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Return the directly-follows counts in both directions and the `relation` per process and activity pair `(a, b)`."""
    edges = materialize(edge_counts(log, by))
    alphabets = (
        edges.where("kind != 'end'")
        .groupBy(*by)
        .agg(collect_set("dst").alias("alphabet"))
    )
    all_pairs = alphabets.withColumn("a", explode("alphabet")).select(
        *by, "a", explode("alphabet").alias("b")
    )
    counts = edges.where(IS_STEP).selectExpr(
        *by, "stack(2, src, dst, n, 0L, dst, src, 0L, n) AS (a, b, n_ab, n_ba)"
    )
    relation = """CASE WHEN n_ab > 0 AND n_ba > 0 THEN 'parallel' WHEN n_ab > 0 THEN 'causes'
                       WHEN n_ba > 0 THEN 'caused_by' ELSE 'unrelated' END"""
    matrix = (
        union_all([counts, all_pairs])
        .groupBy(*by, "a", "b")
        .agg(*[total(name).alias(name) for name in ("n_ab", "n_ba")])
    )
    return matrix.withColumn("relation", expr(relation))


def find_alpha_places(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive places from `edge_counts` output, each with its `kind` and its sorted input and output activities."""
    return apply_per_group(
        edges.select(*by, *EDGE_COLUMNS),
        by,
        _build_places,
        "kind string, inputs array<string>, outputs array<string>",
    )


def build_alpha_net(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a net from `edge_counts` output with one transition per activity, even if it is connected to no place."""
    return apply_per_group(
        edges.select(*by, *EDGE_COLUMNS), by, _build_transitions, TRANSITION_SCHEMA
    )


def discover_alpha(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Discover the alpha net of a log and return it as a transition table."""
    return build_alpha_net(edge_counts(log, by), by)


def _build_places(edges: list[tuple]) -> list[tuple]:
    starts = [dst for kind, _, dst in edges if kind == "start"]
    ends = [src for kind, src, _ in edges if kind == "end"]
    inner_places = sorted(
        _find_inner_places({(src, dst) for kind, src, dst in edges if kind == "step"})
    )
    return [
        (SOURCE, [], starts),
        *[("inner", *place) for place in inner_places],
        (SINK, ends, []),
    ]


def _find_inner_places(
    follows: set[tuple[str, str]],
) -> Iterator[tuple[list[str], list[str]]]:
    """Find places as maximal cliques of (side, activity) vertices: unrelated within a side, causal across sides."""
    without_self_loop = {
        activity
        for edge in follows
        for activity in edge
        if (activity, activity) not in follows
    }
    causal_pairs = sorted(
        (("in", a), ("out", b))
        for a, b in follows
        if (b, a) not in follows and {a, b} <= without_self_loop
    )
    vertices = {vertex for pair in causal_pairs for vertex in pair}
    neighbours = {
        (side, a): {
            (side, b)
            for other_side, b in vertices
            if other_side == side and b != a and not {(a, b), (b, a)} & follows
        }
        for side, a in vertices
    }
    for cause, effect in causal_pairs:
        neighbours[cause].add(effect)
        neighbours[effect].add(cause)
    # Seeding each clique with its smallest cause and effect finds it exactly once and skips one-sided cliques.
    for cause, effect in causal_pairs:
        common_neighbours = neighbours[cause] & neighbours[effect]
        excluded = {
            vertex
            for vertex in common_neighbours
            if vertex < (cause if vertex[0] == "in" else effect)
        }
        for clique in find_maximal_cliques(
            neighbours,
            frozenset({cause, effect}),
            common_neighbours - excluded,
            excluded,
        ):
            yield tuple(
                sorted(activity for side, activity in clique if side == target_side)
                for target_side in ("in", "out")
            )


def _build_transitions(edges: list[tuple]) -> Iterator[tuple]:
    places = {
        f"p{index}" if kind == "inner" else kind: sides
        for index, (kind, *sides) in enumerate(_build_places(edges))
    }
    for transition_id, activity in enumerate(
        sorted({dst for kind, _, dst in edges if kind != "end"}), start=1
    ):
        input_places = [
            name for name, (_, outputs) in places.items() if activity in outputs
        ]
        output_places = [
            name for name, (inputs, _) in places.items() if activity in inputs
        ]
        yield transition_id, activity, input_places, output_places
