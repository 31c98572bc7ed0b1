"""Tests that the end-to-end study from source tables minimizes shuffles of the event log."""

from caseweave.activities import ACTIVITIES
from caseweave.operators.skew import BROADCAST_BYTES_SETTING
from caseweave.plans import building, studies
from tests.metering import collect_job_metrics
from tests.regular_tables import EVENTS_PER_STAY, write_regular_tables
from tests.test_large_exports import assert_lossless_compression


def test_log_is_shuffled_only_for_source_joins_export_and_id_assignment(
    tmp_path_factory,
):
    data_dir = write_regular_tables(tmp_path_factory.mktemp("regular"), n_stays=200)
    settings = {
        BROADCAST_BYTES_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    metrics = collect_job_metrics(
        [studies.run_study_from_sources],
        data_dir,
        tmp_path_factory.mktemp("events"),
        settings,
    )
    assert (
        3
        <= metrics["run_study_from_sources"]["shuffled"] / (200 * EVENTS_PER_STAY)
        <= 5
    )


def test_event_ids_are_sequential_by_stay_and_activity(
    spark, messy_dir, tmp_path, any_limits
):
    clean_df = building.build_clean_event_log(spark, messy_dir, str(tmp_path))
    events = sorted(
        studies._assign_event_ids(clean_df)[0]
        .select("event_id", "stay_id", "activity")
        .collect()
    )
    sort_keys = [(event.stay_id, ACTIVITIES.index(event.activity)) for event in events]
    assert [event.event_id for event in events] == list(
        range(1, clean_df.count() + 1)
    ) and sort_keys == sorted(sort_keys)


def test_large_clean_log_export_is_compressed(spark, tmp_path):
    assert_lossless_compression(
        spark, building.build_clean_event_log, ["clean_log_csv"], tmp_path
    )
