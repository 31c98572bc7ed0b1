"""Tests that a log too large for the configured shuffle partitions gets more tasks rather than larger ones."""

import pytest

from caseweave.operators.skew import SKEW_THRESHOLD_SETTING, TASK_ROWS_SETTING
from caseweave.plans import maps, maps_sql
from tests.helpers import assert_matches_sql
from tests.metering import collect_job_metrics
from tests.regular_tables import write_regular_tables

MAX_TASK_ROWS = 1_500

JOBS = [
    maps.eventually_follows,
    maps.compare_calm_crowded,
    maps.weekly_process_drift,
    maps.compare_home_admitted,
    maps.process_map_by_acuity,
    maps.self_loop_rates_by_acuity,
    maps.triage_to_discharge_rate,
    maps.trace_anomaly_scores,
    maps.process_map,
]


@pytest.fixture(scope="module")
def moved(tmp_path_factory):
    data_dir = write_regular_tables(tmp_path_factory.mktemp("regular"), n_stays=400)
    settings = {
        "spark.sql.shuffle.partitions": "2",
        TASK_ROWS_SETTING: str(MAX_TASK_ROWS),
        SKEW_THRESHOLD_SETTING: "500",
    }
    return collect_job_metrics(
        JOBS, data_dir, tmp_path_factory.mktemp("events"), settings
    )


@pytest.mark.parametrize("job", JOBS)
def test_largest_task_is_within_twice_the_row_limit(moved, job):
    assert 0 < moved[job.__name__]["largest_task"] <= 2 * MAX_TASK_ROWS


def test_eventually_follows_matches_sql_with_low_task_row_limit(
    spark, messy_dir, tight_limits
):
    spark.conf.set(TASK_ROWS_SETTING, "200")
    try:
        assert_matches_sql(
            maps.eventually_follows(spark, messy_dir),
            messy_dir,
            maps_sql.EVENTUALLY_FOLLOWS,
        )
    finally:
        spark.conf.unset(TASK_ROWS_SETTING)
