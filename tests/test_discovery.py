"""Tests for the alpha, heuristics and inductive miners on a textbook log, random logs and realistic tables."""

import json
import random
from itertools import chain, combinations, pairwise, product

import pytest
from pyspark.sql.functions import col, from_json

from caseweave.mining import heuristics
from caseweave.mining.alignment import align_traces, compare_models
from caseweave.mining.alpha import find_alpha_places, discover_alpha
from caseweave.mining.cuts import find_cut
from caseweave.mining.inductive import discover_inductive
from caseweave.mining.markings import can_be_aligned
from caseweave.mining.nets import collect_net, collect_nets, load_net, save_net
from caseweave.mining.replay import token_replay
from caseweave.mining.trees import tree_to_json, tree_to_net
from caseweave.operators.process_map import edge_counts
from caseweave.operators.traces import materialize_trace_chunks
from caseweave.plans import conformance, discovery
from caseweave.plans.discovery_sql import DEPENDENCY_GRAPH
from caseweave.sources.tables import read_stage
from tests.brute_force import best_alignment_cost, is_run, leaves
from tests.helpers import (
    to_tuples,
    assert_matches_sql,
    assert_same_rows,
    make_event_log,
    run_sql,
    load_stay_traces,
)

TEXTBOOK_TRACES = ["abcd"] * 3 + ["acbd"] * 2 + ["aed"]
GROUP_KEYS = ["process"]


def random_logs(seed: int) -> dict[str, list[list[str]]]:
    rng = random.Random(seed)
    return {
        f"log {index}": [
            rng.choices("abcdef"[: 2 + index % 5], k=rng.choice([1, 2, 3, 4, 5, 16]))
            for _ in range(rng.randint(1, 4))
        ]
        for index in range(150)
    }


def nonempty_subsets(items) -> list[tuple]:
    return list(
        chain.from_iterable(
            combinations(sorted(items), size) for size in range(1, len(items) + 1)
        )
    )


def mine_trees(spark, logs) -> dict:
    rows = tree_to_json(
        discover_inductive(make_event_log(spark, logs), GROUP_KEYS), GROUP_KEYS
    ).collect()
    return {row.process: json.loads(row.tree) for row in rows}


def test_all_miners_fit_textbook_log(spark):
    log = make_event_log(spark, {"p": TEXTBOOK_TRACES})
    transitions_by_miner = {
        "alpha": discover_alpha(log),
        "heuristics": heuristics.discover_heuristics(log),
        "inductive": tree_to_net(discover_inductive(log)),
    }
    nets = {
        name: collect_net(transitions)
        for name, transitions in transitions_by_miner.items()
    }
    assert_same_rows(
        compare_models(log, nets).select("replay_fitness", "alignment_fitness"),
        [(1.0, 1.0)] * 3,
    )
    candidates = [
        trace for length in range(5) for trace in product("abcde", repeat=length)
    ]
    for net in nets.values():
        assert {
            "".join(trace)
            for trace in candidates
            if best_alignment_cost(net, trace)[0] == 0
        } == set(TEXTBOOK_TRACES)

    deviating_log = make_event_log(spark, {"p": ["abd"]})
    alpha_nets = {"alpha": nets["alpha"]}
    assert_same_rows(
        token_replay(deviating_log, alpha_nets), [("alpha", "p", 0, 5, 5, 1, 1, 0, 0.8)]
    )
    assert_same_rows(
        align_traces(deviating_log, alpha_nets).select("cost", "fitness"), [(1, 5 / 6)]
    )


def test_heuristics_measures_on_textbook_log(spark):
    log = make_event_log(spark, {"p": TEXTBOOK_TRACES})
    dependency = {
        row.src + row.dst: row.dependency
        for row in heuristics.build_heuristics_graph(log, dependency=0).collect()
    }
    assert [dependency[edge] for edge in ("ab", "ac", "ae", "bc")] == pytest.approx(
        [3 / 4, 2 / 3, 1 / 2, 1 / 6]
    )
    splits = (
        heuristics.classify_splits_and_joins(log)
        .where("side = 'split'")
        .select("b", "c", "measure", "kind")
    )
    assert_same_rows(
        splits,
        [("b", "c", 5 / 6, "AND"), ("b", "e", 0.0, "XOR"), ("c", "e", 0.0, "XOR")],
    )


def test_heuristics_nets_handle_loops_skips_and_parallel_start_and_end(spark):
    logs = {
        "self-loop": ["abbbc", "abc"],
        "short loop": ["abcbcbd", "abd"],
        "skip": ["abc"] * 9 + ["ac"],
        "parallel start": ["abc", "bac"] * 3,
        "parallel end": ["abc", "acb"] * 3,
    }
    nets = collect_nets(
        heuristics.discover_heuristics(
            make_event_log(spark, logs), GROUP_KEYS
        ).withColumn("net", col("process"))
    )
    for name, traces in logs.items():
        assert can_be_aligned(nets[name])
        assert all(
            best_alignment_cost(nets[name], trace)[0] == 0 for trace in traces
        ), name
    assert (
        best_alignment_cost(nets["parallel start"], "ac")[0]
        == best_alignment_cost(nets["parallel end"], "ab")[0]
        == 1
    )


def test_optional_activity_is_not_mined_as_parallel_branch(spark):
    net = collect_net(
        heuristics.discover_heuristics(
            make_event_log(spark, {"p": ["abc"] * 9 + ["ac"]})
        )
    )
    assert best_alignment_cost(net, "ac")[0] == best_alignment_cost(net, "abc")[0] == 0
    assert all(len(transition.outputs) == 1 for transition in net.transitions)


def test_heuristics_net_reports_unreachable_final_marking(spark):
    transitions = heuristics.discover_heuristics(
        make_event_log(spark, {"p": TEXTBOOK_TRACES}), binding_share=2
    )
    assert {row.status for row in transitions.collect()} == {"no_run"}


def test_alpha_places_are_maximal_pairs(spark):
    logs, expected = random_logs(3), []
    for name, traces in logs.items():
        follows = {edge for trace in traces for edge in pairwise(trace)}
        independent_sets = [
            set(subset)
            for subset in nonempty_subsets(set().union(*traces))
            if not follows & set(product(subset, subset))
        ]
        pairs = [
            (a, b)
            for a, b in product(independent_sets, independent_sets)
            if set(product(a, b)) <= follows and not follows & set(product(b, a))
        ]
        maximal_pairs = [
            (a, b)
            for a, b in pairs
            if sum(a <= other_a and b <= other_b for other_a, other_b in pairs) == 1
        ]
        expected += [(name, "inner", sorted(a), sorted(b)) for a, b in maximal_pairs]
    assert_same_rows(
        find_alpha_places(
            edge_counts(make_event_log(spark, logs), GROUP_KEYS), GROUP_KEYS
        ).where("kind = 'inner'"),
        expected,
    )


def test_materializing_traces_preserves_edge_counts(spark, any_limits):
    rng = random.Random(4)
    log = make_event_log(
        spark,
        {
            name: [rng.choices("abc", k=length) for length in (1, 2, 3, 9, 300)]
            for name in "pq"
        },
    )
    assert_same_rows(
        edge_counts(materialize_trace_chunks(log), GROUP_KEYS),
        to_tuples(edge_counts(log, GROUP_KEYS)),
    )


def test_inductive_miner_recovers_known_trees(spark, any_limits):
    examples = {
        "textbook": (
            TEXTBOOK_TRACES,
            ["seq", "a", ["xor", ["and", "b", "c"], "e"], "d"],
        ),
        "optional": (["abc", "ac"], ["seq", "a", ["xor", None, "b"], "c"]),
        "loop": (
            ["ab", "ab" + "cab" * 9 + "dab"],
            ["loop", ["seq", "a", "b"], "c", "d"],
        ),
        "silent loop": (["ab", "ab" * 20], ["loop", ["seq", "a", "b"], None]),
        "repeat": (["a", "a" * 30], ["loop", "a", None]),
        "single": (["a"], "a"),
        "once": (["b" * 20 + "ab", "bab"], ["loop", ["loop", "b", None], "a"]),
        "once, no cut": (["b" * 20 + "ab", "ba"], ["and", "a", ["loop", "b", None]]),
        "once, deeper": (
            ["s" + "b" * 20 + "ab", "sba"],
            ["seq", "s", ["and", "a", ["loop", "b", None]]],
        ),
    }
    trees = mine_trees(spark, {name: traces for name, (traces, _) in examples.items()})
    assert trees == {name: tree for name, (_, tree) in examples.items()}


def test_inductive_models_fit_random_logs(spark):
    logs = random_logs(4)
    nodes = discover_inductive(make_event_log(spark, logs), GROUP_KEYS)
    nets = collect_nets(
        tree_to_net(nodes, GROUP_KEYS).withColumn("net", col("process"))
    )
    rng = random.Random(5)
    for row in tree_to_json(nodes, GROUP_KEYS).collect():
        tree, traces = json.loads(row.tree), logs[row.process]
        assert sorted(leaves(tree)) == sorted(set().union(*traces))
        assert all(is_run(tree, trace) for trace in traces)
        for trace in [
            *traces,
            *[rng.choices(leaves(tree), k=length) for length in range(5)],
        ]:
            assert (best_alignment_cost(nets[row.process], trace)[0] == 0) == is_run(
                tree, trace
            )


def test_trace_chunking_does_not_change_trees(spark, request):
    logs = random_logs(6)
    unchunked_trees = mine_trees(spark, logs)
    request.getfixturevalue("tight_limits")
    assert mine_trees(spark, logs) == unchunked_trees


def _allowed_operators(traces: list[list[str]]) -> set[str]:
    """Return the operators for which some bipartition of the activities is a valid cut."""
    edges = {edge for trace in traces for edge in pairwise(trace)}
    starts = {trace[0] for trace in traces}
    ends = {trace[-1] for trace in traces}
    activities = set().union(*traces)
    reachable = set(edges)
    for via, a, b in product(activities, repeat=3):
        reachable |= {(a, b)} if {(a, via), (via, b)} <= reachable else set()
    allowed = set()
    for first in map(set, nonempty_subsets(activities)[:-1]):
        second = activities - first
        forward, backward = set(product(first, second)), set(product(second, first))
        redo_starts = {b for _, b in edges & forward}
        redo_ends = {a for a, _ in edges & backward}
        cut_checks = {
            "xor": not edges & (forward | backward),
            "seq": forward <= reachable and not backward & reachable,
            "and": forward | backward <= edges
            and all(
                part & boundary
                for part in (first, second)
                for boundary in (starts, ends)
            ),
            "loop": starts | ends <= first
            and edges & (forward | backward)
            == {*product(ends, redo_starts), *product(redo_ends, starts)},
        }
        allowed |= {operator for operator, is_cut in cut_checks.items() if is_cut}
    return allowed


def test_find_cut_returns_first_valid_operator():
    for traces in chain.from_iterable(random_logs(seed).values() for seed in range(20)):
        cut = find_cut(
            {edge for trace in traces for edge in pairwise(["|", *trace, "|"])}
        )
        allowed = _allowed_operators(traces)
        assert (cut and cut[0]) == next(
            (
                operator
                for operator in ("xor", "seq", "and", "loop")
                if operator in allowed
            ),
            None,
        )


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_pathway_trees_fit_their_traces(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT pathway, list(activity ORDER BY ts NULLS LAST, step_id) FROM care_steps GROUP BY pathway, case_id"
    cases = to_tuples(run_sql(data_dir, sql))
    rows = discovery.discover_inductive_per_pathway(spark, data_dir).collect()
    assert sorted(row.pathway for row in rows) == sorted(
        {pathway for pathway, _ in cases}
    )
    for row in rows:
        tree, traces = json.loads(row.tree), [
            trace for pathway, trace in cases if pathway == row.pathway
        ]
        assert (row.n_cases, row.n_activities) == (len(traces), len(leaves(tree)))
        assert sorted(leaves(tree)) == sorted(set().union(*traces))
        assert all(is_run(tree, trace) for trace in traces)
        assert row.root_cut in (_allowed_operators(traces) or {"none"})


def test_heuristics_miner_finds_parallel_branches_in_clean_pathways(spark, medium_dir):
    transitions = discovery.discover_heuristics_per_pathway(spark, medium_dir)
    place_cols = {
        side: from_json(side, "array<string>") for side in ("inputs", "outputs")
    }
    nets = collect_nets(transitions.withColumns({"net": col("pathway"), **place_cols}))
    sql = "SELECT pathway, list(activity ORDER BY ts NULLS LAST, step_id) FROM care_steps GROUP BY pathway, case_id"
    cases = to_tuples(run_sql(medium_dir, sql))
    assert len(nets) == 8 and all(map(can_be_aligned, nets.values()))
    max_fan_out = {
        name: max(len(transition.outputs) for transition in net.transitions)
        for name, net in nets.items()
    }
    assert (
        max_fan_out["lab_order"],
        max_fan_out["imaging"],
        max_fan_out["room_turnover"],
    ) == (2, 2, 3)
    for name in nets.keys() - {"bed_request", "transfer_out"}:
        variants = {tuple(trace) for pathway, trace in cases if pathway == name}
        assert all(
            best_alignment_cost(nets[name], trace)[0] == 0 for trace in variants
        ), name


def test_net_save_load_round_trip(spark, tmp_path):
    net = collect_net(discover_alpha(make_event_log(spark, {"p": ["abbc", "ac"]})))
    assert [
        transition.label
        for transition in net.transitions
        if not transition.inputs + transition.outputs
    ] == ["b"]
    save_net(spark, net, str(tmp_path))
    assert load_net(spark, str(tmp_path)) == net
    assert_same_rows(
        read_stage(spark, tmp_path, "places"),
        [("source", 1, 0), ("sink", 0, 1), ("p1", 0, 0)],
    )


@pytest.mark.parametrize(
    "job", [discovery.discover_heuristics_net, discovery.discover_inductive_model]
)
def test_discovery_job_output_matches_saved_net(spark, small_dir, tmp_path, job):
    elements = job(spark, small_dir, str(tmp_path)).collect()
    net = load_net(spark, str(tmp_path))
    assert can_be_aligned(net)
    if job is discovery.discover_inductive_model:
        assert all(
            best_alignment_cost(net, trace)[0] == 0
            for trace in load_stay_traces(small_dir).values()
        )
    assert any(len(transition.outputs) > 1 for transition in net.transitions)
    assert net.labels == sorted(
        set().union(*load_stay_traces(small_dir, "triaged").values())
    )
    assert sorted(row.name for row in elements if row.element == "place") == sorted(
        net.places
    )
    assert sum(row.element == "arc" for row in elements) == sum(
        len(transition.inputs + transition.outputs) for transition in net.transitions
    )


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_mining_study(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    if tables == "messy_dir":
        request.getfixturevalue("tight_limits")
    scores = {
        row.miner: row
        for row in discovery.run_mining_study(spark, data_dir, str(tmp_path)).collect()
    }
    traces = list(load_stay_traces(data_dir, "triaged").values())
    assert set(scores) == {"alpha", "heuristics", "inductive"}
    for miner, row in scores.items():
        net = load_net(spark, str(tmp_path / miner))
        assert (row.num_traces, row.n_events) == (len(traces), sum(map(len, traces)))
        if row.failed_traces:
            assert not can_be_aligned(net)
            assert (row.failed_traces, row.alignment_fitness, row.sync_moves) == (
                len(traces),
                None,
                0,
            )
            continue
        empty_trace_cost = best_alignment_cost(net, [])[0]
        fitness = [
            1 - best_alignment_cost(net, trace)[0] / (len(trace) + empty_trace_cost)
            for trace in traces
        ]
        assert row.alignment_fitness == pytest.approx(sum(fitness) / len(traces))
        assert row.sync_moves + row.log_moves == row.n_events
    inductive = scores["inductive"]
    alpha = scores["alpha"]
    assert inductive.replay_fitness == inductive.alignment_fitness == 1
    assert inductive.missing == inductive.remaining == inductive.log_moves == 0
    replay_totals = (
        alpha.num_traces,
        alpha.replay_fitness,
        alpha.missing,
        alpha.consumed,
        alpha.remaining,
        alpha.produced,
    )
    assert_same_rows(conformance.alpha_replay_fitness(spark, data_dir), [replay_totals])
    assert_matches_sql(
        read_stage(spark, tmp_path, "heuristics/dependency_graph"),
        data_dir,
        DEPENDENCY_GRAPH,
    )
    assert (
        read_stage(spark, tmp_path, "inductive/process_tree")
        .where("parent IS NULL")
        .count()
        == 1
    )
