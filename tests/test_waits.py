"""Tests that waiting-time analysis shuffles each event once and handles edge cases. The small logs are synthetic."""

from caseweave.mining.nets import PetriNet, Transition
from caseweave.mining.waits import summarize_waiting_times
from caseweave.operators.skew import SKEW_THRESHOLD_SETTING, TASK_ROWS_SETTING
from caseweave.operators.stays import as_stay_log
from caseweave.plans import conformance
from caseweave.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.metering import collect_job_metrics
from tests.regular_tables import EVENTS_PER_STAY, write_regular_tables

SCHEMA = "event_id long, stay_id long, activity string, timestamps string"
STEPS = [("a", ("source",), ("p",)), ("b", ("p",), ("p",)), ("c", ("p",), ("sink",))]
NETS = {
    "loop": PetriNet(
        tuple(Transition(index, *step) for index, step in enumerate(STEPS))
    )
}
MAX_TASK_ROWS = 10_000


def test_events_are_shuffled_once_into_tasks_sized_for_fan_out(
    data_root, tmp_path, tmp_path_factory
):
    data_dir = write_regular_tables(tmp_path, n_stays=400)
    (tmp_path / "care_nets.parquet").symlink_to(data_root / "sf0.001/care_nets.parquet")
    settings = {
        "spark.sql.shuffle.partitions": "2",
        TASK_ROWS_SETTING: str(MAX_TASK_ROWS),
        SKEW_THRESHOLD_SETTING: "500",
    }
    metrics = collect_job_metrics(
        [conformance.net_waiting_times],
        data_dir,
        tmp_path_factory.mktemp("events"),
        settings,
    )
    assert (
        1 <= metrics["net_waiting_times"]["shuffled"] / (400 * EVENTS_PER_STAY) <= 1.2
    )
    assert metrics["net_waiting_times"]["largest_task"] <= MAX_TASK_ROWS / 4


def test_handles_malformed_rows_and_skewed_stay(spark, any_limits):
    def make_ts(minute: int) -> str:
        return f"2024-01-01 08:{minute:02}:00"

    traces_by_stay = {
        1: [
            ("a", make_ts(0)),
            *[("b", make_ts(minute)) for minute in range(1, 31)],
            ("c", make_ts(40)),
        ],
        2: [
            ("a", make_ts(0)),
            ("b", make_ts(2)),
            ("b", make_ts(2)),
            ("x", make_ts(3)),
            (None, make_ts(4)),
            ("c", make_ts(7)),
        ],
        3: [("a", make_ts(0)), ("b", make_ts(1)), ("b", "unreadable"), ("c", None)],
        4: [("c", make_ts(0))],
        None: [("a", make_ts(0)), ("c", make_ts(9))],
    }
    events = [
        (stay_id, *event)
        for stay_id, trace in traces_by_stay.items()
        for event in trace
    ]
    log = as_stay_log(
        create_small_df(
            spark, [(event_id, *event) for event_id, event in enumerate(events)], SCHEMA
        )
    )
    expected = [
        ("loop", "p", "b", 33, 3, 1980, 60.0, 120),
        ("loop", "p", "c", 2, 2, 900, 450.0, 600),
    ]
    spark.conf.set(TASK_ROWS_SETTING, "8")
    try:
        assert_same_rows(summarize_waiting_times(log, NETS), expected)
    finally:
        spark.conf.unset(TASK_ROWS_SETTING)


def test_returns_empty_result_without_events_or_nets(spark):
    assert (
        summarize_waiting_times(
            as_stay_log(create_small_df(spark, [], SCHEMA)), NETS
        ).count()
        == 0
    )
    assert (
        summarize_waiting_times(
            as_stay_log(create_small_df(spark, [(1, 1, "a", "2024-01-01")], SCHEMA)), {}
        ).count()
        == 0
    )
