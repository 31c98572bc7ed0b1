"""End-to-end tests on seven synthetic stays covering boundary cases, with hand-computed expected results."""

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from caseweave.activities import ACTIVITIES, DISCHARGE, ENTER, TRIAGE, VITAL_SIGN_CHECK
from caseweave.mining.alignment import align_traces, summarize_alignments
from caseweave.mining.nets import PetriNet, Transition
from caseweave.mining.replay import summarize_replay, token_replay
from caseweave.operators import log_build, statistics
from caseweave.operators.event_log import sort_log, preview
from caseweave.operators.occupancy import flag_crowded
from caseweave.operators.process_map import self_loop_rate, transition_times
from caseweave.operators.stays import (
    stays_with_concurrency,
    as_stay_log,
    with_concurrency,
)
from caseweave.operators.traces import build_traces
from caseweave.sources.schemas import TABLE_SCHEMAS
from caseweave.sources.storage import materialize
from caseweave.sources.tables import create_small_df
from tests.helpers import to_tuples, assert_same_rows

ACTIVITY_CODES = dict(zip(ACTIVITIES, "ETVRPD"))


def timestamp_at(time_of_day: str) -> str:
    return f"2150-01-01 {time_of_day}:00"


INPUT_ROWS = {
    ("edstays", "stay_id long, subject_id long, intime string, outtime string"): [
        (1, 10, timestamp_at("08:00"), timestamp_at("16:20")),
        (2, 11, timestamp_at("09:00"), timestamp_at("10:00")),
        (3, 12, timestamp_at("10:00"), timestamp_at("18:21")),
        (4, 13, timestamp_at("12:00"), "2150-01-02"),
        (5, 14, timestamp_at("13:00"), timestamp_at("13:00")),
        (6, 15, timestamp_at("14:00"), None),
        (7, 11, timestamp_at("20:00"), timestamp_at("21:00")),
    ],
    ("triage", "stay_id long, acuity int"): list(
        enumerate([1, 3, 5, 2, 4, 3, None], start=1)
    ),
    ("diagnosis", "stay_id long, seq_num int"): [
        (1, 1),
        (1, 2),
        (2, 1),
        (4, 1),
        (7, 2),
    ],
    ("vitalsign", "stay_id long, charttime string"): [
        *[
            (1, timestamp_at(time_of_day))
            for time_of_day in ("07:50", "08:30", "09:00", "16:20")
        ],
        *[(4, timestamp_at(time_of_day)) for time_of_day in ("12:30", "14:30")],
        (99, timestamp_at("10:00")),
    ],
    ("medrecon", "stay_id long, charttime string"): [
        (2, timestamp_at(time_of_day)) for time_of_day in ("09:10", "09:10", "10:05")
    ],
    ("pyxis", "stay_id long, charttime string"): [
        (1, timestamp_at("09:00")),
        (4, timestamp_at("13:00")),
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: log_build.align_to_log_schema(
            create_small_df(spark, rows, schema), TABLE_SCHEMAS[name]
        )
        for (name, schema), rows in INPUT_ROWS.items()
    }


@pytest.fixture(scope="module")
def log(tables):
    clean_log = log_build.sort_built_log(log_build.build_event_log(tables, clean=True))
    return as_stay_log(
        materialize(clean_log.withColumn("event_id", monotonically_increasing_id()))
    )


def test_builds_expected_traces(tables, log):
    assert log_build.build_event_log(tables).count() == 29
    encoded_traces = {
        row.stay_id: "".join(map(ACTIVITY_CODES.get, row.activities))
        for row in build_traces(log).collect()
    }
    assert encoded_traces == {1: "VETVVPD", 2: "ETRRD", 3: "ETD", 4: "ETVPVD", 7: "ET"}


def test_drops_events_at_exact_discharge_time(tables):
    vitals_df = log_build.label_chart_rows(tables["vitalsign"], VITAL_SIGN_CHECK)
    filtered_df = log_build.drop_after_end(
        vitals_df, log_build.discharge_events(tables["edstays"])
    )
    assert_same_rows(
        vitals_df.exceptAll(filtered_df).selectExpr("stay_id", "string(timestamps)"),
        [(1, timestamp_at("16:20"))],
    )


def test_computes_log_statistics(log):
    case_sizes_df = statistics.case_sizes(log)
    assert_same_rows(statistics.log_summary(log), [(4, 5, 23, 6)])
    assert_same_rows(
        statistics.activity_counts(log, [ENTER, DISCHARGE]),
        [(ENTER, 5), (DISCHARGE, 4)],
    )
    assert_same_rows(
        statistics.events_per_case_stats(case_sizes_df), [(2, 7, 4.6, 5.0)]
    )
    assert_same_rows(
        statistics.case_duration_stats(case_sizes_df),
        [(1.0, 43_200.0, 21_492.2, 30_060.0)],
    )


def test_sorts_log_by_case_or_time(log):
    assert (
        "".join(str(row.stay_id) for row in sort_log(log).collect())
        == "11111112222233344444477"
    )
    assert (
        "".join(str(row.stay_id) for row in sort_log(log, "time").collect())
        == "11111122222334444413774"
    )
    assert to_tuples(preview(log, ["activity"], 2)) == [(VITAL_SIGN_CHECK,), (ENTER,)]


def test_assigns_zones_and_flags_crowded_stays(log):
    stays_df, threshold = flag_crowded(stays_with_concurrency(log, "zone"))
    expected = [
        (1, "Q1", 3, True),
        (2, "Q2", 2, False),
        (3, "Q3", 3, True),
        (4, "Q4", 3, True),
    ]
    assert_same_rows(
        stays_df.select("stay_id", "zone", "concurrency", "crowded_flag"), expected
    )
    assert threshold == 3
    # Timestamp ties are broken by stay_id: with a higher id, the 10:00 departure is processed after the 10:00 arrival.
    renumbered_df = with_concurrency(
        stays_df.selectExpr(
            "IF(stay_id = 2, 9, stay_id) AS stay_id", "arrival", "departure"
        )
    )
    assert renumbered_df.where("stay_id = 9").first().concurrency == 3


def test_computes_transition_times_and_self_loop_rate(log):
    median_gaps = {
        ACTIVITY_CODES[row.src] + ACTIVITY_CODES[row.dst]: row.median_gap_s
        for row in transition_times(log).collect()
    }
    assert [median_gaps[edge] for edge in ("ET", "TV", "VP", "VV", "RR")] == [
        1,
        1_799,
        900,
        1_800,
        0,
    ]
    assert_same_rows(
        self_loop_rate(log, activity=VITAL_SIGN_CHECK).select("loop_cases", "n_cases"),
        [(1, 5)],
    )


def test_computes_conformance_against_direct_path_net(log):
    transition_specs = [
        (ENTER, "source", "a"),
        (TRIAGE, "a", "b"),
        (DISCHARGE, "b", "sink"),
    ]
    nets = {
        "direct": PetriNet(
            tuple(
                Transition(i, label, (src,), (dst,))
                for i, (label, src, dst) in enumerate(transition_specs)
            )
        )
    }
    assert_same_rows(
        summarize_replay(token_replay(log, nets)), [(5, 4, 14 / 15, 1, 19, 1, 19)]
    )
    mean_fitness = (0.6 + 0.75 + 1 + 2 / 3 + 0.8) / 5
    assert_same_rows(
        summarize_alignments(align_traces(log, nets)),
        [("direct", 5, 1, mean_fitness, 14, 9, 1, 0)],
    )
