"""Tests that grouping by case uses more tasks as the number of cases grows, even with one heavily skewed case."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from caseweave.activities import (
    DISCHARGE,
    DISPENSATION,
    ENTER,
    TRIAGE,
    VITAL_SIGN_CHECK,
)
from caseweave.operators.skew import SKEW_THRESHOLD_SETTING, TASK_ROWS_SETTING
from caseweave.plans import maps, maps_sql
from caseweave.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_matches_sql
from tests.metering import collect_job_metrics

N_STAYS = 8_000
LONG_STAY_EVENTS = 2_000
MAX_TASK_ROWS = 1_500
ROW_LIMIT_CONF = {
    TASK_ROWS_SETTING: str(MAX_TASK_ROWS),
    SKEW_THRESHOLD_SETTING: str(LONG_STAY_EVENTS // 2),
}

JOBS = {
    maps.weekly_process_drift: maps_sql.WEEKLY_DRIFT,
    maps.compare_home_admitted: maps_sql.HOME_VS_ADMITTED,
    maps.process_map_by_acuity: maps_sql.PROCESS_MAP_BY_ACUITY,
    maps.self_loop_rates_by_acuity: maps_sql.SELF_LOOP_RATES,
    maps.triage_to_discharge_rate: maps_sql.TRIAGE_TO_DISCHARGE_RATE,
    maps.trace_anomaly_scores: maps_sql.ANOMALY_SCORES,
    maps.process_map: maps_sql.PROCESS_MAP,
}


def _regular_stay(stay: int, n_events: int) -> list[dict]:
    """Build a stay with a fixed path and timestamp, so per-edge and per-gap aggregates are small relative to per-case rows."""
    common_fields = {
        "timestamps": "2024-01-01",
        "acuity": stay % 5 + 1,
        "disposition": ["HOME", "ADMITTED"][stay % 2],
    }
    return [
        common_fields | {"activity": activity}
        for activity in [ENTER, TRIAGE, VITAL_SIGN_CHECK, DISCHARGE] * (n_events // 4)
    ]


def _irregular_stay(stay: int, n_events: int) -> list[dict]:
    """Build a stay with repeated milestones, tied and unparseable timestamps, and null attributes."""
    rng = random.Random(stay)
    middle_activities = rng.choices(
        [TRIAGE, VITAL_SIGN_CHECK, DISPENSATION, DISCHARGE], k=n_events - 3
    )
    days = [stay % 20 + rng.randint(1, 8) for _ in range(n_events)]
    timestamps = sorted(
        f"2024-01-{day:02} 08:{rng.randrange(60):02}:00" for day in days
    )
    return [
        {
            "activity": activity,
            "timestamps": (
                timestamps[index]
                if rng.random() < 0.8
                else rng.choice([None, "unknown"])
            ),
            "acuity": [1, 2, 3, 4, 5, None][(stay + index) % 6],
            "disposition": rng.choice(["HOME", "ADMITTED"]) if stay % 7 != 1 else None,
        }
        for index, activity in enumerate([ENTER, TRIAGE, *middle_activities, DISCHARGE])
    ]


def _write_log(data_dir: Path, make_stay: Callable[[int, int], list[dict]]) -> str:
    # All stays are synthetic. Stay 0 is the skewed key.
    events = [
        event | {"stay_id": stay, "event_id": stay * LONG_STAY_EVENTS + index}
        for stay in range(N_STAYS)
        for index, event in enumerate(make_stay(stay, 4 if stay else LONG_STAY_EVENTS))
    ]
    schema = to_arrow_schema(TABLE_SCHEMAS["eventlog"])
    pq.write_table(pa.Table.from_pylist(events, schema), data_dir / "eventlog.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def moved(tmp_path_factory):
    data_dir = _write_log(tmp_path_factory.mktemp("regular"), _regular_stay)
    settings = ROW_LIMIT_CONF | {"spark.sql.shuffle.partitions": "2"}
    return collect_job_metrics(
        list(JOBS), data_dir, tmp_path_factory.mktemp("events"), settings
    )


@pytest.fixture(scope="module")
def irregular_dir(tmp_path_factory) -> str:
    return _write_log(tmp_path_factory.mktemp("irregular"), _irregular_stay)


@pytest.fixture
def small_tasks(spark):
    for name, value in ROW_LIMIT_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in ROW_LIMIT_CONF:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_rows_per_task_are_bounded(moved, job):
    assert 0 < moved[job.__name__]["largest_task"] <= 2 * MAX_TASK_ROWS


@pytest.mark.parametrize("job", JOBS)
def test_results_match_sql_with_low_task_row_limit(
    spark, irregular_dir, small_tasks, check_job, job
):
    check_job(
        lambda job: assert_matches_sql(
            job(spark, irregular_dir), irregular_dir, JOBS[job]
        )
    )
