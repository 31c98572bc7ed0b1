"""Tests for alignments and token replay, checked against single-trace reference implementations."""

import json
import random

import pytest

from caseweave.mining.alignment import (
    align_traces,
    compare_models,
    estimate_fitness,
    guided_replay,
)
from caseweave.mining.markings import can_be_aligned, diagnose_net
from caseweave.mining.nets import PetriNet, Transition
from caseweave.mining.replay import filter_plain_nets, token_replay
from caseweave.plans import conformance
from caseweave.plans.inputs import read_care_nets, read_stay_log
from tests.brute_force import (
    best_alignment_cost,
    fire,
    replay_tokens,
    reachable_markings,
)
from tests.helpers import to_tuples, assert_same_rows, make_event_log, load_stay_traces


def make_net(*transitions: tuple[str | None, str, str]) -> PetriNet:
    """Build a Petri net from (label, input places, output places) tuples with space-separated place names."""
    return PetriNet(
        tuple(
            Transition(
                transition_id, label, tuple(inputs.split()), tuple(outputs.split())
            )
            for transition_id, (label, inputs, outputs) in enumerate(transitions)
        )
    )


def random_net(rng: random.Random) -> PetriNet:
    place_sets = [
        " ".join(rng.sample("pqrs", rng.choice([1, 1, 2]))) for _ in range(14)
    ]
    input_output_pairs = [
        ("source", place_sets[0]),
        (place_sets[1], "sink"),
        *zip(place_sets[2::2], place_sets[3::2]),
    ]
    return make_net(
        *[(rng.choice([None, "a", "b", "c"]), *places) for places in input_output_pairs]
    )


def random_nets(rng: random.Random, n_nets: int) -> dict[str, PetriNet]:
    nets = {}
    while len(nets) < n_nets:
        net = random_net(rng)
        if can_be_aligned(net):
            nets[f"net {len(nets)}"] = net
    return nets


def assert_best_alignment(row, net: PetriNet, trace: list[str]) -> None:
    assert (row.cost, row.silent_moves, row.log_moves) == best_alignment_cost(
        net, trace
    )
    assert row.fitness == pytest.approx(
        1 - row.cost / (len(trace) + best_alignment_cost(net, [])[0])
    )
    moves = json.loads(row.moves)
    assert [activity for activity, _ in moves if activity != ">>"] == trace
    transitions_by_id = {
        transition.transition_id: transition for transition in net.transitions
    }
    fired = [
        (activity, transitions_by_id[transition_id])
        for activity, transition_id in moves
        if transition_id != ">>"
    ]
    marking = ("source",)
    for activity, transition in fired:
        assert activity in (">>", transition.label)
        marking = fire(marking, transition)
    assert marking == ("sink",)
    assert (
        row.sync_moves
        == sum(activity != ">>" for activity, _ in fired)
        == len(trace) - row.log_moves
    )
    assert (
        row.model_moves
        == len(fired) - row.sync_moves
        == row.cost - row.log_moves + row.silent_moves
    )
    assert row.silent_moves == sum(transition.label is None for _, transition in fired)


def test_alignments_are_optimal_on_random_nets(spark, any_limits):
    rng = random.Random(1)
    nets = random_nets(rng, 40)
    traces = [
        rng.choices("aabbcx", k=rng.choice([1, 2, 3, 5, 8, 40])) for _ in range(40)
    ]
    rows = align_traces(
        make_event_log(spark, {"p": traces}), nets, with_moves=True
    ).collect()
    assert len(rows) == len(nets) * len(traces)
    for row in rows:
        assert_best_alignment(row, nets[row.net], traces[row.case_id])


def test_guided_replay_flags_exactly_the_non_fitting_traces(spark, any_limits):
    rng = random.Random(2)
    nets = random_nets(rng, 30)
    traces = [rng.choices("abc", k=rng.choice([1, 2, 3, 4, 30])) for _ in range(60)]
    rows = guided_replay(make_event_log(spark, {"p": traces}), nets).collect()
    assert sum(row.fitness == 1 for row in rows) > 50
    for row in rows:
        known_activities = [
            activity
            for activity in traces[row.case_id]
            if activity in nets[row.net].labels
        ]
        assert row.unknown_events == len(traces[row.case_id]) - len(known_activities)
        assert 0 <= row.missing <= row.consumed and 0 <= row.remaining <= row.produced
        assert (row.fitness == 1) == (
            best_alignment_cost(nets[row.net], known_activities)[0] == 0
        )


def test_token_and_guided_replay_match_reference_on_plain_nets(
    spark, messy_dir, any_limits
):
    log = read_stay_log(spark, messy_dir)
    nets = filter_plain_nets(read_care_nets(spark, messy_dir))
    traces = load_stay_traces(messy_dir)
    replay_rows = to_tuples(token_replay(log, nets))
    expected = [
        (name, stay_id, *replay_tokens(net, trace))
        for name, net in nets.items()
        for stay_id, trace in traces.items()
    ]
    assert_same_rows([row[:6] for row in replay_rows], expected)
    assert_same_rows(guided_replay(log, nets), replay_rows)


def test_token_replay_rejects_silent_transitions(spark):
    with pytest.raises(ValueError, match="guided_replay"):
        token_replay(
            make_event_log(spark, {"p": ["a"]}),
            {"net": make_net((None, "source", "sink"))},
        )


def test_conformance_jobs_match_reference_on_care_nets(spark, small_dir):
    nets = read_care_nets(spark, small_dir)
    traces = load_stay_traces(small_dir)
    rows = conformance.align_cases(spark, small_dir).collect()
    assert sorted((row.net, row.stay_id) for row in rows) == sorted(
        (net, stay_id) for net in nets for stay_id in traces
    )
    for row in rows:
        assert_best_alignment(row, nets[row.net], traces[row.stay_id])

    def summarize_net(net: str) -> tuple:
        net_rows = [row for row in rows if row.net == net]
        move_counts = [
            sum(row[column] for row in net_rows)
            for column in ("sync_moves", "log_moves", "model_moves", "silent_moves")
        ]
        return (
            net,
            len(net_rows),
            sum(row.cost == 0 for row in net_rows),
            sum(row.fitness for row in net_rows) / len(net_rows),
            *move_counts,
        )

    assert_same_rows(
        conformance.compare_nets_by_alignment(spark, small_dir),
        map(summarize_net, nets),
    )
    expected_fit = {
        (row.net, row.stay_id): row.cost == 0
        for row in rows
        if not nets[row.net].is_plain
    }
    replay_rows = conformance.token_replay_silent_nets(spark, small_dir).collect()
    assert {
        (row.net, row.stay_id): row.fitness == 1 for row in replay_rows
    } == expected_fit


def test_alignment_skips_unbounded_and_dead_nets(spark, messy_dir, tight_limits):
    nets = read_care_nets(spark, messy_dir)
    traces = load_stay_traces(messy_dir)
    rows = conformance.align_cases(spark, messy_dir).collect()
    assert {row.net for row in rows} == {"line", "fork", "silent"}
    for row in rows:
        assert_best_alignment(row, nets[row.net], traces[row.stay_id])


def test_boundedness_and_reachability_match_marking_enumeration():
    rng = random.Random(3)
    for net in [random_net(rng) for _ in range(300)]:
        markings = reachable_markings(net, limit=150)
        expected = (
            "unbounded"
            if markings is None
            else "aligned" if ("sink",) in markings else "no_run"
        )
        assert diagnose_net(net).status == expected


def test_handles_net_with_millions_of_markings(spark, any_limits):
    labels = "abcdefghijklmnopqrstuvw"
    branches = [(label, f"before_{label}", f"after_{label}") for label in labels]
    _, start_places, end_places = map(" ".join, zip(*branches))
    nets = {
        "wide": make_net(
            (None, "source", start_places), *branches, (None, end_places, "sink")
        )
    }
    log = make_event_log(spark, {"p": [labels, labels[::-1]]})
    assert_same_rows(align_traces(log, nets).select("cost", "fitness"), [(0, 1.0)] * 2)
    assert_same_rows(
        guided_replay(log, nets).select("missing", "remaining"), [(0, 0)] * 2
    )
    if not log.ordering.heavy:
        assert_same_rows(
            align_traces(make_event_log(spark, {"p": [labels[1:] + "w"]}), nets).select(
                "cost"
            ),
            [(2,)],
        )


def test_fitting_traces_replay_with_perfect_fitness_on_unbounded_nets(
    spark, any_limits
):
    transitions = [
        ("s", "source", "p"),
        (None, "q", "r"),
        ("b", "r", ""),
        ("e", "p", "sink"),
    ]
    nets = {
        "visible": make_net(*transitions, ("a", "p", "p q")),
        "silent": make_net(*transitions, (None, "p", "p q")),
    }
    rows = guided_replay(
        make_event_log(spark, {"p": ["sabe", "s" + "a" * 6 + "b" * 6 + "e", "sbe"]}),
        nets,
    ).collect()
    assert len(rows) == 6 and {
        (row.net, row.case_id) for row in rows if row.fitness < 1
    } == {("visible", 2)}


def test_alignments_are_optimal_with_eight_parallel_branches(spark):
    branches = [(label, f"before_{label}", f"after_{label}") for label in "abcdefgh"]
    _, start_places, end_places = map(" ".join, zip(*branches))
    net = make_net(
        (None, "source", start_places), *branches, (None, end_places, "sink")
    )
    traces = ["hgfedcba", "abc", "aabbccddeeffgghh", "x"]
    for row in align_traces(
        make_event_log(spark, {"p": traces}), {"wide": net}, with_moves=True
    ).collect():
        assert_best_alignment(row, net, list(traces[row.case_id]))


def test_model_comparison_reports_failed_alignments(spark):
    nets = {
        "no run": make_net(("a", "source", "p"), ("b", "q", "sink")),
        "floods its sink": make_net(("a", "source", ""), ("b", "", "sink")),
    }
    rows_by_net = {
        row.net: row
        for row in compare_models(
            make_event_log(spark, {"p": ["ab", "abb"]}), nets
        ).collect()
    }
    no_run_row = rows_by_net["no run"]
    unbounded_row = rows_by_net["floods its sink"]
    assert (
        no_run_row.failed_traces,
        no_run_row.alignment_fitness,
        no_run_row.sync_moves,
    ) == (2, None, 0)
    assert (no_run_row.n_events, no_run_row.missing) == (5, 3)
    assert (
        unbounded_row.failed_traces,
        unbounded_row.sync_moves,
        unbounded_row.log_moves,
    ) == (0, 4, 1)
    assert unbounded_row.alignment_fitness == pytest.approx((1 + 0.8) / 2)


def test_fitness_estimate_uses_deterministic_sample(spark, medium_dir):
    log = read_stay_log(spark, medium_dir)
    nets = read_care_nets(spark, medium_dir)
    exact_by_net = {
        row.net: row
        for row in conformance.compare_nets_by_alignment(spark, medium_dir).collect()
    }
    estimates = estimate_fitness(log, nets, error=0.1).collect()
    assert_same_rows(
        estimate_fitness(log.with_events(log.events.repartition(3)), nets, error=0.1),
        estimates,
    )
    assert all(row.n_aligned < row.num_traces / 2 for row in estimates)
    for error, rows in {
        0.1: estimates,
        0.01: conformance.approx_alignment_fitness(spark, medium_dir).collect(),
    }.items():
        assert {row.net: row.num_traces for row in rows} == {
            net: row.num_traces for net, row in exact_by_net.items()
        }
        assert all(
            abs(row.approx_fitness - exact_by_net[row.net].avg_fitness) <= error
            for row in rows
        )


def test_returns_no_rows_without_nets(spark, any_limits):
    log = make_event_log(spark, {"p": ["ab" * 20]})
    assert (
        token_replay(log, {}).count()
        == guided_replay(log, {}).count()
        == align_traces(log, {}).count()
        == 0
    )
