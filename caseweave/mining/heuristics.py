"""The heuristics miner (Weijters, van der Aalst and Alves de Medeiros, 2006).

The dependency graph is computed from one row per activity pair. Concurrency between its branches is inferred from
the cases (Weijters and Ribeiro, 2011). `by` lists the grouping columns that identify a process.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from caseweave.mining.markings import diagnose_net, explore_coverability
from caseweave.mining.nets import SINK, SOURCE, TRANSITION_SCHEMA, PetriNet, Transition
from caseweave.operators.event_log import EventLog
from caseweave.operators.process_map import IS_STEP, edge_counts
from caseweave.operators.skew import lookup_join
from caseweave.operators.small_groups import apply_per_group
from caseweave.operators.traces import trace_pieces
from caseweave.sources.storage import materialize

# Conventional thresholds for the dependency, length-two-loop and AND measures.
DEPENDENCY_THRESHOLD = 0.5
LOOP_THRESHOLD = 0.5
AND_THRESHOLD = 0.65
# An input or output binding is treated as noise below this share of the activity's events.
MIN_BINDING_SHARE = 0.02
# Rare edges between parallel branches multiply tokens and cause state explosion. A model is too complex if it still
# has more than this many markings per activity after its well-formed blocks are reduced.
MAX_STATES_PER_ACTIVITY = 30

# An activity, its side ('split' or 'join') and the branches activated together. None marks the trace start or end.
Binding = tuple[str | None, str, tuple[str | None, ...]]


def score_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `dependency` and `loop_two` to `edge_counts`, summing both directions in a window over the unordered pair."""
    pair_window = Window.partitionBy(
        *by, "kind", least("src", "dst"), greatest("src", "dst")
    )
    pair_count = F.sum("n").over(pair_window)
    return_count = F.sum("n_returns").over(pair_window)
    return edges.withColumns(
        {
            "dependency": (2 * col("n") - pair_count) / (pair_count + 1),
            "loop_two": when(
                col("src") != col("dst"), return_count / (return_count + 1)
            ),
        }
    )


def _is_strong_edge(dependency: float, loop_two: float) -> Column:
    return (col("dependency") >= dependency) | (col("loop_two") >= loop_two)


def build_dependency_graph(
    scored_edges: DataFrame,
    by: Sequence[str] = (),
    dependency: float = DEPENDENCY_THRESHOLD,
    loop_two: float = LOOP_THRESHOLD,
) -> DataFrame:
    """Filter the output of `score_edges` to the edges between activities that meet either threshold."""
    strong_edges = scored_edges.where(IS_STEP).where(
        _is_strong_edge(dependency, loop_two)
    )
    return strong_edges.select(*by, "src", "dst", "n", "dependency", "loop_two")


def build_heuristics_graph(
    log: EventLog, by: Sequence[str] = (), dependency: float = DEPENDENCY_THRESHOLD
) -> DataFrame:
    """Build the frequency-weighted dependency graph of a log."""
    return build_dependency_graph(score_edges(edge_counts(log, by), by), by, dependency)


def _explode_branches(graph: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit each edge as branch `b` of both its source's split and its target's join. Null marks a trace boundary."""
    src = "IF(kind = 'start', NULL, src)"
    dst = "IF(kind = 'end', NULL, dst)"
    return graph.select(
        *by,
        "n",
        expr(f"stack(2, {src}, 'split', {dst}, {dst}, 'join', {src}) AS (a, side, b)"),
    )


def _to_undirected_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.where(IS_STEP).select(
        *by, least("src", "dst").alias("b"), greatest("src", "dst").alias("c"), "n"
    )


def classify_branch_pairs(
    scored_edges: DataFrame,
    graph: DataFrame,
    by: Sequence[str] = (),
    and_threshold: float = AND_THRESHOLD,
) -> DataFrame:
    """Classify each branch pair `b < c` of a split or join of `a` in `graph` as 'AND' or 'XOR'.

    Branches that often directly follow each other are considered concurrent. `scored_edges` supplies those counts.
    """
    gateways = (
        _explode_branches(graph, by)
        .groupBy(*by, "a", "side")
        .agg(collect_list(struct("b", "n")).alias("branches"))
    )
    pairs = gateways.selectExpr("*", "inline(branches) AS (b, n_b)").selectExpr(
        "*", "inline(branches) AS (c, n_c)"
    )
    adjacency_counts = (
        _to_undirected_edges(scored_edges, by)
        .groupBy(*by, "b", "c")
        .agg(F.sum("n").alias("n_adjacent"))
    )
    pair_counts = (
        pairs.where("b < c")
        .drop("branches")
        .join(adjacency_counts, [*by, "b", "c"], "left")
    )
    measure = expr("coalesce(n_adjacent, 0) / (n_b + n_c + 1)")
    kind = when(measure >= and_threshold, "AND").otherwise("XOR")
    return pair_counts.select(
        *by, "a", "side", "b", "c", measure.alias("measure"), kind.alias("kind")
    )


def classify_splits_and_joins(
    log: EventLog,
    by: Sequence[str] = (),
    dependency: float = DEPENDENCY_THRESHOLD,
    and_threshold: float = AND_THRESHOLD,
) -> DataFrame:
    """Run `classify_branch_pairs` on a log's dependency edges, excluding self-loops."""
    scored_edges = materialize(score_edges(edge_counts(log, by), by))
    graph = scored_edges.where(f"{IS_STEP} AND src != dst").where(
        col("dependency") >= dependency
    )
    return classify_branch_pairs(scored_edges, graph, by, and_threshold)


def build_heuristics_net(
    log: EventLog,
    scored_edges: DataFrame,
    by: Sequence[str] = (),
    dependency: float = DEPENDENCY_THRESHOLD,
    binding_share: float = MIN_BINDING_SHARE,
) -> DataFrame:
    """Build a net from a log and its scored edges, with one transition per activity plus silent routing transitions.

    In addition to the strong edges, each activity keeps its best incoming and outgoing edge so that it stays
    connected. Length-two loops are only detected between activities without frequent self-loops. Splits and joins
    are the sets of edges that cases use together, so they are consistent with each other. The `status` column is
    'aligned', or 'no_run' if the final marking is unreachable.
    """
    is_self_loop = expr(f"{IS_STEP} AND src = dst")
    score = when(~is_self_loop, col("dependency"))
    src_window = Window.partitionBy(*by, col("kind") == "start", "src")
    dst_window = Window.partitionBy(*by, col("kind") == "end", "dst")
    self_loop_counts = [
        F.sum(when(is_self_loop, col("n")).otherwise(0)).over(w)
        for w in (src_window, dst_window)
    ]
    is_short_loop = (col("loop_two") >= LOOP_THRESHOLD) & (
        greatest(*self_loop_counts) < col("n") * dependency
    )
    is_best = (score == F.max(score).over(src_window)) | (
        score == F.max(score).over(dst_window)
    )
    graph = scored_edges.withColumn(
        "_kept", (col("dependency") >= dependency) | is_short_loop | is_best
    ).where("_kept")

    # The constant column provides a join key when `by` is empty.
    process_keys = [lit(0).alias("_process"), *by]
    edge = expr("array(IF(kind = 'start', NULL, src), IF(kind = 'end', NULL, dst))")
    graphs = materialize(
        graph.groupBy(*process_keys).agg(to_json(collect_list(edge)).alias("_edges"))
    )
    variants = (
        trace_pieces(log)
        .groupBy(*process_keys, expr("piece = 0 AS is_first"), "is_last", "activities")
        .count()
    )
    variants = lookup_join(variants, graphs, ["_process", *by])
    variants = variants.select(
        *by, "_edges", "is_first", "is_last", "activities", "count"
    )
    fields = StructType.fromDDL("a string, side string, branches array<string>, n long")
    schema = StructType([*variants.select(*by).schema.toNullable(), *fields])
    bindings = variants.mapInArrow(
        partial(_count_bindings, to_arrow_schema(schema)), schema
    )
    bindings = bindings.groupBy(
        *by, "a", "side", sort_array("branches").alias("branches")
    ).agg(F.sum("n").alias("n"))
    return apply_per_group(
        bindings,
        by,
        partial(_build_transitions, binding_share),
        f"{TRANSITION_SCHEMA}, status string",
    )


def discover_heuristics(
    log: EventLog,
    by: Sequence[str] = (),
    dependency: float = DEPENDENCY_THRESHOLD,
    binding_share: float = MIN_BINDING_SHARE,
) -> DataFrame:
    """Discover the heuristics net of a log and return it as a transition table."""
    return build_heuristics_net(
        log, score_edges(edge_counts(log, by), by), by, dependency, binding_share
    )


def _count_bindings(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, graph_cache = Counter(), {}
        for *process_key, edges_json, is_first, is_last, activities, n in zip(
            *[column.to_pylist() for column in batch.columns]
        ):
            if edges_json not in graph_cache:
                graph_cache[edges_json] = defaultdict(list)
                for src, dst in json.loads(edges_json):
                    graph_cache[edges_json][dst].append(src)
            for binding in _extract_bindings(
                [None] * is_first + activities + [None] * is_last,
                graph_cache[edges_json],
            ):
                counts[(*process_key, *binding)] += n
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, (*key, n))) for key, n in counts.items()], schema
        )


def _extract_bindings(
    trace: list[str | None], predecessors: dict[str | None, list]
) -> Iterator[Binding]:
    """Yield a trace's bindings, linking each event to the latest event of each predecessor activity.

    Links implied transitively by another predecessor are skipped. Each segment of a split trace is processed
    independently, so tokens that cross a segment boundary are not counted.
    """
    last_seen = {}
    ancestor_masks = {}
    successors = defaultdict(list)
    for index, activity in enumerate(trace):
        min_index, reached_mask, branches = last_seen.get(activity, 0), 1 << index, []
        for pred_index in sorted(
            [
                pos
                for src in predecessors[activity]
                if (pos := last_seen.get(src, -1)) >= min_index
            ],
            reverse=True,
        ):
            if not reached_mask >> pred_index & 1:
                reached_mask |= ancestor_masks[trace[pred_index]]
                branches.append(trace[pred_index])
                successors[pred_index].append(activity)
        if branches:
            yield activity, "join", tuple(branches)
        last_seen[activity], ancestor_masks[activity] = index, reached_mask
    for pred_index, branches in successors.items():
        yield trace[pred_index], "split", tuple(branches)


def _build_transitions(min_share: float, counted: list[tuple]) -> list[tuple]:
    """Build transitions from the frequent bindings, most frequent first, skipping any that make the net too complex."""
    totals, bindings = Counter(), []
    for a, side, _, n in counted:
        totals[a, side] += n
    for a, side, branches, n in sorted(counted, key=lambda binding: -binding[-1]):
        endpoint_totals = [
            totals[a, side],
            *[totals[b, "join" if side == "split" else "split"] for b in branches],
        ]
        # A single edge may be the main path to a rare activity. Parallel branches must be frequent for every endpoint.
        is_frequent = n >= min_share * (
            min(endpoint_totals) if len(branches) == 1 else max(endpoint_totals)
        )
        if is_frequent:
            bindings.append((a, side, branches))
    net = _build_net_from_bindings(
        _select_admissible_bindings([], bindings), {a for a, _ in totals}
    )
    status = diagnose_net(net).status
    return [(*transition, status) for transition in net.transitions]


def _exceeds_complexity_limits(bindings: list[Binding]) -> bool:
    """Check whether the net has too many states per activity, or more tokens than its largest binding has branches."""
    net = _build_net_from_bindings(bindings)
    max_tokens = max([1, *[len(branches) for _, _, branches in bindings]])
    max_states = MAX_STATES_PER_ACTIVITY * len(net.labels)
    return any(
        index > max_states or sum(marking) > max_tokens
        for index, marking in enumerate(explore_coverability(net))
    )


def _select_admissible_bindings(
    accepted: list[Binding], candidates: list[Binding]
) -> list[Binding]:
    """Accept the candidates that stay within the complexity limits. Few violate them, so bisection needs few checks."""
    if not _exceeds_complexity_limits(accepted + candidates):
        return accepted + candidates
    mid = len(candidates) // 2
    return (
        _select_admissible_bindings(
            _select_admissible_bindings(accepted, candidates[:mid]), candidates[mid:]
        )
        if mid
        else accepted
    )


def _build_net_from_bindings(
    bindings: list[Binding], activities: set = frozenset()
) -> PetriNet:
    """Build a net with an input and output place per activity, connecting them with silent binding transitions."""

    def input_place(activity: str | None) -> str:
        return SINK if activity is None else f"before {activity!r}"

    def output_place(activity: str | None) -> str:
        return SOURCE if activity is None else f"after {activity!r}"

    and_split_edges = {
        (a, b)
        for a, side, branches in bindings
        if side == "split" and len(branches) > 1
        for b in branches
    }

    def edge_place(src: str | None, dst: str | None) -> str:
        return (
            f"{output_place(src)}, {input_place(dst)}"
            if (src, dst) in and_split_edges
            else output_place(src)
        )

    specs = [
        (a, [input_place(a)], [output_place(a)])
        for a in sorted({*activities, *[a for a, _, _ in bindings]} - {None})
    ]
    for a, side, branches in sorted(bindings, key=repr):
        if side == "join":
            specs.append((None, [edge_place(b, a) for b in branches], [input_place(a)]))
        elif (a, branches[0]) in and_split_edges:
            specs.append(
                (None, [output_place(a)], [edge_place(a, b) for b in branches])
            )
    indexed_specs = enumerate(specs, start=1)
    return PetriNet(
        tuple(
            Transition(index, label, *map(tuple, sides))
            for index, (label, *sides) in indexed_specs
        )
    )
