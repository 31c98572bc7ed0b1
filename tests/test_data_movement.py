"""Check the total rows read and shuffled by the main jobs with broadcast joins disabled."""

import pytest

from caseweave.operators.skew import BROADCAST_BYTES_SETTING
from caseweave.plans import building, cohorts, conformance, discovery, log_tools, maps
from caseweave.plans.building_sql import RAW_LOG
from tests.helpers import run_sql
from tests.metering import collect_job_metrics

EXPORTED_LOG = "SELECT event_id FROM eventlog"

# Job -> (log query, max rows read, max rows shuffled), with limits given as multiples of the log's row count.
# Case tables and materialized stages count too. One extra pass over the log would exceed a budget.
IO_BUDGETS = {
    # Covers the source joins, the join with stay IDs and validity, and the sorted export.
    building.build_clean_event_log: (RAW_LOG, 10.2, 4.2),
    # Covers the source joins. Everything else runs on counts aggregated by stay and activity.
    building.profile_log_cleaning: (RAW_LOG, 3.0, 3.4),
    # All three exports share a single join.
    cohorts.run_cohort_study: (EXPORTED_LOG, 8.5, 3.2),
    # All three miners share a single shuffle for the cohort join and the traces.
    discovery.run_mining_study: (EXPORTED_LOG, 3.9, 2.2),
    conformance.alpha_replay_fitness: (EXPORTED_LOG, 4.0, 2.6),
    log_tools.order_log: (EXPORTED_LOG, 4.0, 2.6),
    maps.process_map: (EXPORTED_LOG, 2.0, 1.8),
}


@pytest.fixture(scope="module")
def moved(medium_dir, tmp_path_factory):
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return collect_job_metrics(
        list(IO_BUDGETS),
        medium_dir,
        tmp_path_factory.mktemp("events"),
        no_broadcast_conf,
    )


@pytest.mark.parametrize("job", IO_BUDGETS)
def test_job_stays_within_io_budget(moved, medium_dir, job):
    log_sql, max_read_ratio, max_shuffle_ratio = IO_BUDGETS[job]
    n_events = run_sql(medium_dir, log_sql).num_rows
    metrics = moved[job.__name__]
    assert n_events <= metrics["read"] <= max_read_ratio * n_events
    assert n_events <= metrics["shuffled"] <= max_shuffle_ratio * n_events
