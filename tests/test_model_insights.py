"""Check precision, deviations, waiting times, rules and fragments against per-trace reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import mean, median

from caseweave.mining.alignment import count_activity_deviations, precision
from caseweave.mining.nets import PetriNet
from caseweave.mining.rules import discover_rules
from caseweave.mining.waits import summarize_waiting_times
from caseweave.operators.fragments import frequent_fragments
from tests.brute_force import fire
from tests.helpers import assert_same_rows, make_event_log
from tests.test_conformance import make_net, random_nets


def random_traces(seed: int, alphabet: str, lengths: list[int], n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)]


def enabled_labels_after(net: PetriNet, prefix: str) -> set[str] | None:
    def fire_label(markings: set, label: str | None) -> set:
        return {
            fire(marking, transition)
            for marking in markings
            for transition in net.transitions
            if transition.label == label
        } - {None}

    markings = {("source",)}
    for label in [None, *prefix]:
        markings = fire_label(markings, label) if label else markings
        while new_markings := fire_label(markings, None) - markings:
            markings |= new_markings
    return (
        {label for label in net.labels if fire_label(markings, label)}
        if markings
        else None
    )


def test_precision_counts_allowed_and_escaping_labels(spark, any_limits):
    nets = random_nets(random.Random(7), 8) | {
        "flower": make_net(*[(label, "source", "source") for label in "abc"])
    }
    traces = random_traces(7, "aabc", [1, 2, 3, 20], 30) + [
        "ab" * 9 + "a",
        "ab" * 9 + "c",
        "cb" + "ab" * 8 + "b",
    ]
    next_activities = defaultdict(list)
    for trace in traces:
        for index, activity in enumerate(trace):
            next_activities[trace[:index]].append(activity)
    expected = []
    for name, net in nets.items():
        scored = [
            (labels, next_activities[prefix])
            for prefix in next_activities
            if (labels := enabled_labels_after(net, prefix)) is not None
        ]
        n_allowed = sum(len(labels) * len(events) for labels, events in scored)
        n_escaping = sum(
            len(labels - set(events)) * len(events) for labels, events in scored
        )
        n_scored = sum(len(events) for _, events in scored)
        expected.append(
            (
                name,
                sum(map(len, traces)),
                n_scored,
                n_allowed,
                n_escaping,
                1 - n_escaping / max(n_allowed, 1),
            )
        )
    assert_same_rows(precision(make_event_log(spark, {"p": traces}), nets), expected)


def test_precision_with_unbounded_silent_transition(spark):
    net = make_net(
        (None, "source", "source q"),
        ("a", "source", "p"),
        ("b", "p q", "p"),
        ("c", "p", "sink"),
    )
    assert_same_rows(
        precision(make_event_log(spark, {"p": ["abbb"]}), {"pump": net}),
        [("pump", 4, 4, 7, 3, 4 / 7)],
    )


def test_deviations_break_ties_by_activity(spark, any_limits):
    nets = {
        "line": make_net(
            ("a", "source", "p"),
            ("b", "p", "q"),
            ("c", "q", "sink"),
            ("d", "q", "sink"),
        ),
        "dead": make_net(("a", "source", "p")),
    }
    # Either swapped event could be the deviation. Tie-breaking assigns the log move to b, and the model move to d over c.
    expected = [
        ("a", 2, 0, 0, 0, 0),
        ("b", 1, 1, 1, 1, 1),
        ("c", 0, 0, 0, 0, 0),
        ("d", 0, 0, 2, 0, 2),
    ]
    expected.append(("x", 0, 30, 0, 1, 0))
    result = count_activity_deviations(
        make_event_log(spark, {"p": ["ba", "a" + "x" * 30 + "b"]}), nets
    )
    assert_same_rows(result, [("line", *row) for row in expected])


def test_waiting_times_consume_tokens_in_fifo_order(spark, any_limits):
    net = make_net(
        ("a", "source", "p q"),
        ("b", "p", "p"),
        ("c", "q", "source"),
        ("d", "p q", "sink"),
    )
    traces = random_traces(8, "aabcdx", [3, 8, 40], 25)
    waits = defaultdict(list)
    for case_id, trace in enumerate(traces):
        token_queues = defaultdict(list, source=[None])
        for minute, activity in enumerate(trace):
            for transition in [
                transition
                for transition in net.transitions
                if transition.label == activity
            ]:
                for place in transition.inputs:
                    if (
                        token_queues[place]
                        and (produced_at := token_queues[place].pop(0)) is not None
                    ):
                        waits[place, activity].append(
                            (case_id, 60 * (minute - produced_at))
                        )
                for place in transition.outputs:
                    token_queues[place].append(minute)
    columns = {key: list(zip(*pairs)) for key, pairs in waits.items()}
    expected = [
        (
            "net",
            *key,
            len(durations),
            len(set(case_ids)),
            sum(durations),
            float(median(durations)),
            max(durations),
        )
        for key, (case_ids, durations) in columns.items()
    ]
    assert_same_rows(
        summarize_waiting_times(make_event_log(spark, {"p": traces}), {"net": net}),
        expected,
    )


def test_discovers_rules_and_violations(spark, any_limits):
    predicates = {
        "requires": lambda trace, k, b: b in trace,
        "excludes": lambda trace, k, b: b not in trace,
        "followed_by": lambda trace, k, b: b in trace[k:],
        "preceded_by": lambda trace, k, b: b in trace[:k],
        "directly_followed_by": lambda trace, k, b: trace[k + 1 :].startswith(b),
        "directly_preceded_by": lambda trace, k, b: trace[:k].endswith(b),
    }
    logs = {
        "p": ["abc"] * 9 + ["ab" * 15, "z"] + random_traces(9, "abcd", [1, 2, 5], 9),
        "q": ["ba", "b", "x"],
    }
    expected_rules, expected_violations = [], []
    for name, traces in logs.items():
        for a, b in permutations(set("".join(traces)), 2):
            activated = {
                case_id: trace for case_id, trace in enumerate(traces) if a in trace
            }
            for rule, predicate in predicates.items():
                violating_ids = {
                    case_id
                    for case_id, t in activated.items()
                    for k in range(len(t))
                    if t[k] == a and not predicate(t, k, b)
                }
                n_satisfied = len(activated) - len(violating_ids)
                support = len(activated) / len(traces)
                if support >= 0.1 and n_satisfied / len(activated) >= 0.6:
                    expected_rules.append(
                        (
                            name,
                            rule,
                            a,
                            b,
                            len(activated),
                            n_satisfied,
                            support,
                            n_satisfied / len(activated),
                        )
                    )
                    expected_violations += [
                        (name, rule, a, b, case_id) for case_id in violating_ids
                    ]
    rules_df, violating_ids = discover_rules(
        make_event_log(spark, logs), ["process"], min_support=0.1, min_confidence=0.6
    )
    assert_same_rows(rules_df, expected_rules)
    assert_same_rows(violating_ids, expected_violations)


def test_finds_frequent_fragments_of_any_length(spark, any_limits):
    traces = random_traces(10, "aab", [1, 2, 7, 9, 30], 20) + [
        "c" + "ab" * 9,
        "ab" * 10,
        "b" + "ab" * 9 + "c",
    ]
    counts = Counter(
        t[start:end]
        for t in traces
        for start in range(len(t))
        for end in range(start + 2, len(t) + 1)
    )
    shares = {
        fragment: mean(float(fragment in trace) for trace in traces)
        for fragment in counts
    }
    expected = [
        (
            ",".join(fragment),
            len(fragment),
            counts[fragment],
            round(share * 23),
            share,
            60.0 * (len(fragment) - 1),
        )
        for fragment, share in shares.items()
        if share >= 0.1
    ]
    assert_same_rows(
        frequent_fragments(make_event_log(spark, {"p": traces}), min_share=0.1),
        expected,
    )
