"""Scalability tests: work must not grow with unrelated data, or must be distributed across tasks. All rows are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from caseweave.operators.components import connected_components
from caseweave.operators.occupancy import hourly_census
from caseweave.operators.prototypes import nearest_prototypes
from caseweave.operators.traces import keep_frequent_variants
from caseweave.sources.csv import read_csv
from caseweave.sources.storage import resolve_output_dir, get_shared_dir
from caseweave.sources.tables import read_stage, create_small_df
from caseweave.streaming import history
from caseweave.streaming.monitoring import stream_monitoring_sessions
from tests.brute_force import edit_distance
from tests.helpers import to_tuples, assert_same_rows, make_event_log
from tests.messy_tables import write_table

START = datetime(2024, 1, 1)


def test_batch_reads_bounded_number_of_history_files_for_its_cases(
    spark, tmp_path, monkeypatch
):
    original_read, last_read = history._read, {}

    def spy_read(*args):
        last_read["rows"] = original_read(*args)
        return last_read["rows"]

    monkeypatch.setattr(history, "_read", spy_read)
    for batch_id in range(30):
        events_df = spark.range(0, 20, 1, 1).selectExpr(
            f"IF(id = 0, 0, {batch_id + 1} * 4096 + id) AS case_id"
        )
        history_df, _ = history.append_to_history(
            events_df, batch_id, str(tmp_path), ["case_id"]
        )
        assert len(last_read["rows"].inputFiles()) <= history.MAX_PARTS
    assert last_read["rows"].count() == history_df.count() == 29


def test_late_check_in_long_stay_rewrites_only_adjacent_sessions(spark, tmp_path):
    def ingest_batch(part: str, minutes: list[int]):
        rows = [
            {"stay_id": 1, "charttime": str(START + timedelta(minutes=minute))}
            for minute in minutes
        ]
        write_table(tmp_path, "vitalsign", rows, part=part)
        return stream_monitoring_sessions(spark, str(tmp_path), str(tmp_path / "out"))

    assert (
        ingest_batch(
            "first", [1440 * day + minute for day in range(50) for minute in (600, 660)]
        ).count()
        == 100
    )
    assert ingest_batch("late", [1440 * 20 + 630]).count() == 99
    assert to_tuples(
        read_stage(spark, tmp_path / "out/sessions/changes", "1")
        .select("n_checks")
        .dropna()
    ) == [(3,)]


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    path = tmp_path / "rows.csv"
    schema = StructType.fromDDL("id long, note string, pain double")
    path.write_text("id,note,pain\n" + '1,"",""\n2,,\n3,"a,""b""",1.5\n' * 60_000)
    df = read_csv(spark, str(path), schema, split_files=True)
    assert df.rdd.getNumPartitions() > 1
    expected = [
        (1, "", None, 60_000),
        (2, None, None, 60_000),
        (3, 'a,"b"', 1.5, 60_000),
    ]
    assert_same_rows(df.groupBy(*df.columns).count(), expected)
    path.write_text('id,note,pain\n1,"two\nlines",2\n')
    with pytest.raises(ValueError, match="line break"):
        read_csv(spark, str(path), schema, split_files=True)


def test_hourly_census_handles_far_future_departure(spark):
    stays = [
        (START, START + timedelta(hours=250_001)),
        (START, START + timedelta(minutes=90)),
    ]
    census_df = hourly_census(
        create_small_df(spark, stays, "arrival timestamp_ntz, departure timestamp_ntz")
    )
    assert_same_rows(
        census_df.groupBy("mean_census").count(), [(2.0, 1), (1.5, 1), (1.0, 249_999)]
    )


def test_variant_coverage_with_skewed_stays(spark, tight_limits):
    traces = ["ab"] * 3 + ["a" * 600 + suffix for suffix in "bcdefghijklmnop"]
    filtered_df = keep_frequent_variants(
        make_event_log(spark, {"p": traces}), 0.5
    ).events.select("case_id", "variant_rank")
    assert_same_rows(filtered_df.distinct(), enumerate([1, 1, 1, 2, 3, 4, 5, 6, 7]))


def test_long_traces_are_compared_with_long_prototypes_in_chunks(spark, tight_limits):
    rng = random.Random(12)
    prototypes = [rng.choices("abc", k=length) for length in (40, 3, 130)]
    traces = (
        [prototypes[0]] * 4
        + [prototypes[1]] * 3
        + [prototypes[2]] * 2
        + [prototypes[0][1:], prototypes[2][:-5]]
    )
    traces += [rng.choices("abcx", k=length) for length in (2, 14, 41, 90, 200)]
    nearest = [
        min(
            (edit_distance(trace, prototype), rank)
            for rank, prototype in enumerate(prototypes, 1)
        )
        for trace in traces
    ]
    expected = [
        ("p", case_id, rank, distance)
        for case_id, (distance, rank) in enumerate(nearest)
    ]
    assert_same_rows(
        nearest_prototypes(make_event_log(spark, {"p": traces}), 3), expected
    )


def test_chain_spanning_multiple_batches_is_one_component(spark):
    edges_df = (
        spark.range(60_000)
        .selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
        .repartition(8, "a")
    )
    assert [
        row["count"]
        for row in connected_components(edges_df).groupBy("component").count().collect()
    ] == [60_001]


def test_default_output_dir_is_outside_checkpoint_dir(spark):
    assert not resolve_output_dir(spark, None, "job").startswith(
        get_shared_dir(spark).removeprefix("file:")
    )
