"""Check that fragments are pre-aggregated within each partition and counted correctly across block boundaries."""

import random
from collections import Counter

from caseweave.operators.fragments import BLOCK_EVENTS, STRIDE, frequent_fragments
from caseweave.plans.variants import frequent_trace_fragments
from tests.helpers import assert_same_rows, make_event_log
from tests.metering import collect_job_metrics
from tests.regular_tables import EVENTS_PER_STAY, write_regular_tables


def test_occurrences_are_aggregated_before_shuffle(tmp_path_factory):
    data_dir = write_regular_tables(tmp_path_factory.mktemp("regular"), n_stays=400)
    metrics = collect_job_metrics(
        [frequent_trace_fragments], data_dir, tmp_path_factory.mktemp("events"), {}
    )
    n_occurrences = 400 * EVENTS_PER_STAY * (EVENTS_PER_STAY + 1) // 2
    assert 0 < metrics["frequent_trace_fragments"]["shuffled"] <= n_occurrences / 3


def test_case_spanning_multiple_blocks_is_counted_once(spark):
    rng = random.Random(0)
    lengths = [
        3,
        BLOCK_EVENTS,
        BLOCK_EVENTS + 1,
        BLOCK_EVENTS + STRIDE,
        3 * BLOCK_EVENTS,
    ]
    traces = ["".join(rng.choices("ab", k=length)) for length in lengths]
    counts = Counter(
        t[start:end]
        for t in traces
        for start in range(len(t))
        for end in range(start + 2, len(t) + 1)
    )
    expected = [
        (
            ",".join(fragment),
            len(fragment),
            n,
            n_cases,
            n_cases / len(traces),
            60.0 * (len(fragment) - 1),
        )
        for fragment, n in counts.items()
        if (n_cases := sum(fragment in trace for trace in traces)) >= 2
    ]
    assert_same_rows(
        frequent_fragments(make_event_log(spark, {"p": traces}), min_share=0.1),
        expected,
    )
