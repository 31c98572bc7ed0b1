"""Check that approximations stay within their error bounds and expected values satisfy their linear equations."""

import datetime
import math
from collections import Counter

import numpy as np
import pytest

from caseweave.operators.event_log import as_event_log
from caseweave.operators.sketches import estimate_range
from caseweave.operators.traces import frequent_variants
from caseweave.plans import (
    crowding,
    crowding_sql,
    log_tools,
    log_tools_sql,
    maps,
    maps_sql,
    variants,
)
from caseweave.sources.tables import read_stage
from tests.helpers import to_tuples, run_sql, load_stay_traces


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    if request.param == "messy_dir":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_per_period(spark, data_dir, tmp_path):
    exact = {
        period: counts
        for period, *counts in to_tuples(run_sql(data_dir, log_tools_sql.PERIOD_COUNTS))
    }
    estimated = {
        period: counts
        for period, *counts in to_tuples(
            log_tools.approx_log_profile(spark, data_dir, str(tmp_path))
        )
    }
    assert estimated.keys() == exact.keys()
    for period, counts in estimated.items():
        assert counts[0] == exact[period][0]
        assert counts[1:] == pytest.approx(exact[period][1:], rel=0.05, abs=2)
    summaries = read_stage(spark, tmp_path, "daily_summaries")
    march_counts = estimate_range(
        summaries, datetime.date(2024, 3, 1), datetime.date(2024, 3, 31)
    ).first()
    assert list(march_counts) == pytest.approx(
        exact.get("2024-03", [0, 0, 0]), rel=0.05, abs=2
    )


def test_approx_transition_quantiles(spark, data_dir):
    exact = {
        (src, dst): gaps
        for src, dst, gaps in to_tuples(run_sql(data_dir, maps_sql.SORTED_GAPS))
    }
    rows = to_tuples(maps.approx_transition_quantiles(spark, data_dir))
    assert {(src, dst): n for src, dst, n, *_ in rows} == {
        edge: len(gaps) for edge, gaps in exact.items()
    }
    for src, dst, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n + 1))
            assert (
                exact[src, dst][min_rank - 1]
                <= estimate
                <= exact[src, dst][max_rank - 1]
            )


def test_approx_frequent_variants(spark, data_dir):
    exact = Counter(map(",".join, load_stay_traces(data_dir).values()))
    rows = to_tuples(variants.approx_frequent_variants(spark, data_dir))
    assert {variant for variant, n in exact.items() if n >= 0.005 * exact.total()} <= {
        variant for variant, _, _ in rows
    }
    for variant, estimate, total in rows:
        assert total == exact.total() and exact[variant] >= 0.004 * total
        assert abs(estimate - exact[variant]) <= 0.001 * total


def test_frequent_variants_when_cardinality_exceeds_sketch_capacity(
    spark, tight_limits
):
    # Single-event cases: 110 of 'a', 75 of 'b' and 20,000 unique ones. The last case has 40 events.
    activity_expr = "CASE WHEN id < 110 THEN 'a' WHEN id < 185 THEN 'b' ELSE string(id) END AS activity"
    events = spark.range(20_225).selectExpr(
        "id", "least(id, 20185) AS case_id", activity_expr, "'2024-01-01' AS time"
    )
    log = as_event_log(events, "case_id", "activity", "time", "id")
    [(variant, estimate, total)] = to_tuples(
        frequent_variants(log, min_share=0.005, error=0.001)
    )
    assert (variant, total) == ("a", 20_186) and abs(estimate - 110) <= 0.0005 * total


def test_approx_crowding_threshold(spark, data_dir):
    concurrency = run_sql(data_dir, crowding_sql.STAY_CROWDING)[
        "concurrency"
    ].to_numpy()
    [(n_cases, threshold, n_crowded)] = to_tuples(
        crowding.approx_crowding_threshold(spark, data_dir)
    )
    if len(concurrency) == 0:
        assert (n_cases, threshold, n_crowded) == (0, None, 0)
    else:
        assert (
            math.floor(np.percentile(concurrency, 74))
            <= threshold
            <= math.ceil(np.percentile(concurrency, 76))
        )
        assert (n_cases, n_crowded) == (
            len(concurrency),
            (concurrency >= threshold).sum(),
        )


def test_expected_time_to_end_satisfies_linear_equations(spark, data_dir):
    solution = {
        (row.pathway, row.activity): row
        for row in maps.expected_time_to_end(spark, data_dir).collect()
    }
    equations = to_tuples(run_sql(data_dir, maps_sql.STEPS_AFTER_EACH_ACTIVITY))
    assert len(solution) == len(equations)
    for pathway, activity, steps in equations:
        row = solution[pathway, activity]
        non_terminal_steps = [
            step for step in steps if step["next_activity"] is not None
        ]
        successors = [
            (step["gap_s"], solution[pathway, step["next_activity"]])
            for step in non_terminal_steps
        ]
        assert row.n == len(steps)
        assert row.expected_steps * row.n == pytest.approx(
            sum(1 + next_row.expected_steps for _, next_row in successors)
        )
        assert row.expected_seconds * row.n == pytest.approx(
            sum(gap + next_row.expected_seconds for gap, next_row in successors)
        )
