"""Tests that streaming jobs converge to the batch result regardless of arrival order, batching and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.schemas import TABLE_SCHEMAS
from caseweave.streaming import department, ingest, monitoring, processes, results_sql
from tests.helpers import assert_matches_sql
from tests.messy_tables import INVALID_TIMESTAMPS, write_table

SQL_BY_JOB = {
    ingest.stream_log_ingest: results_sql.INGESTED_EVENTS,
    ingest.stream_chart_events: results_sql.CHART_EVENTS,
    department.stream_hourly_activity: results_sql.HOURLY_ACTIVITY,
    department.stream_case_state: results_sql.CASE_STATES,
    department.stream_census: results_sql.QUARTER_HOUR_CENSUS,
    processes.stream_process_map: results_sql.PATHWAY_MAPS,
    processes.stream_conformance_alerts: results_sql.CONFORMANCE_ALERTS,
    monitoring.stream_dispensation_followup: results_sql.DISPENSATION_FOLLOWUPS,
    monitoring.stream_monitoring_sessions: results_sql.MONITORING_SESSIONS,
}
UPSERT_JOBS = [job for job in SQL_BY_JOB if job.__module__ != ingest.__name__]
FEED_TABLES = ("eventlog", "care_steps", "vitalsign", "medrecon", "pyxis")
STATIC_TABLES = ("edstays", "triage", "diagnosis", "care_nets")
N_DELIVERIES = 3

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def write_delivery(source_dir: str, feed_dir: Path, delivery_index: int) -> None:
    """Write one random split of each feed table, plus the full static tables, to the feed directory."""
    for name in FEED_TABLES:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        write_table(
            feed_dir,
            name,
            rows[delivery_index::N_DELIVERIES],
            part=f"delivery-{delivery_index}",
        )
    for name in STATIC_TABLES:
        write_table(
            feed_dir, name, pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        )


def agrees_with_sql(spark, data_dir: str, job) -> None:
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


@parametrize_jobs
def test_single_batch_of_realistic_data_matches_sql(spark, medium_dir, check_job, job):
    check_job(partial(agrees_with_sql, spark, medium_dir))


@parametrize_jobs
def test_empty_feed_matches_sql(spark, empty_dir, check_job, job):
    check_job(partial(agrees_with_sql, spark, empty_dir))


@parametrize_jobs
def test_out_of_order_batches_match_sql_after_restart(
    spark, messy_dir, tmp_path, tight_limits, check_job, job
):
    def check(job) -> None:
        feed_dir = tmp_path / job.__name__ / "feed"
        output_dir = str(tmp_path / job.__name__ / "out")
        write_delivery(messy_dir, feed_dir, 0)
        assert_matches_sql(
            job(spark, str(feed_dir), output_dir), feed_dir, SQL_BY_JOB[job]
        )
        write_delivery(messy_dir, feed_dir, 1)
        write_delivery(messy_dir, feed_dir, 2)
        assert_matches_sql(
            job(spark, str(feed_dir), output_dir, files_per_batch=1),
            messy_dir,
            SQL_BY_JOB[job],
        )

    check_job(check)


@pytest.mark.parametrize("job", UPSERT_JOBS, ids=lambda job: job.__name__)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, messy_dir, tmp_path, monkeypatch, check_job, job
):
    feed_dir = tmp_path / "feed"
    original_commit = KeyedTable._commit
    crashed_dirs = set()
    for delivery_index in range(N_DELIVERIES):
        write_delivery(messy_dir, feed_dir, delivery_index)

    def commit_and_crash_once(table, df, kind, batch_id):
        original_commit(table, df, kind, batch_id)
        if batch_id == 1 and Path(table.folder).parent not in crashed_dirs:
            crashed_dirs.add(Path(table.folder).parent)
            raise RuntimeError("simulated crash")

    def check(job) -> None:
        run_job = partial(
            job, spark, str(feed_dir), str(tmp_path / job.__name__), files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run_job()
        assert_matches_sql(run_job(), messy_dir, SQL_BY_JOB[job])

    monkeypatch.setattr(KeyedTable, "_commit", commit_and_crash_once)
    check_job(check)


def test_ingest_preserves_columns_and_quarantines_invalid_timestamps(
    spark, messy_dir, tmp_path
):
    ingest.stream_log_ingest(spark, messy_dir, str(tmp_path))
    assert (tmp_path / "event_log/event_date=2024-03-10").is_dir()
    assert spark.read.parquet(str(tmp_path / "event_log")).columns == [
        *TABLE_SCHEMAS["eventlog"].names,
        "event_date",
    ]
    assert {
        row.timestamps
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    } == set(INVALID_TIMESTAMPS)
