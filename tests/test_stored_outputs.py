"""Tests for persisted job outputs: exports, samples, reruns, resumed runs and upserts."""

import csv
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow.csv import write_csv
from pyspark.sql.functions import desc, lit

from caseweave.__main__ import build_parser, find_jobs, main
from caseweave.operators.revisions import REVISION_SCHEMA, StayStore, refresh_log
from caseweave.operators.sampling import stratified_case_sample
from caseweave.operators.stays import ZONE_COLUMNS
from caseweave.plans import building, building_sql, cohorts, cohorts_sql, discovery
from caseweave.sources.csv import export_csv, read_csv, read_event_log
from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.schemas import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    SOURCE_COLUMNS,
    SchemaError,
    build_schema,
)
from caseweave.sources.staged_run import StagedRun
from caseweave.sources.tables import (
    append_stage,
    read_sources,
    read_stage,
    read_table,
    create_small_df,
    write_stage,
)
from caseweave.sources.versions import list_versions, get_current_version
from tests.helpers import to_tuples, assert_matches_sql, assert_same_rows, run_sql


def read_exported_rows(spark, export_dir: Path) -> list[dict]:
    """Read the current version of a CSV export with Python's csv module, in file name order."""
    rows = []
    for path in sorted(Path(get_current_version(spark, export_dir)).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


def count_versions(spark, output_dir: Path, *names: str) -> list[int]:
    return [len(list_versions(spark, output_dir / name)) for name in names]


def stop(*arguments):
    raise RuntimeError("simulated stop")


def test_rerun_overwrites_catalog_table(spark, small_dir, messy_dir, tmp_path):
    for data_dir in (small_dir, messy_dir):
        building.extract_case_ids(
            spark, data_dir, str(tmp_path), namespace="rerun_test"
        )
        assert_matches_sql(
            spark.table("rerun_test.case_ids"), data_dir, building_sql.CASE_IDS
        )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('simulated stop')) AS id"
    )
    write_stage(spark.range(2), tmp_path, "numbers")
    for write_fn in (write_stage, append_stage):
        with pytest.raises(Exception, match="simulated stop"):
            write_fn(failing_df, tmp_path, "numbers")
    assert_same_rows(read_stage(spark, tmp_path, "numbers"), [(0,), (1,)])
    assert_same_rows(
        append_stage(spark.range(1), tmp_path, "numbers"), [(0,), (0,), (1,)]
    )
    write_stage(spark.range(5, 6), tmp_path, "numbers")
    assert_same_rows(read_stage(spark, tmp_path, "numbers"), [(5,)])


def test_resumes_only_interrupted_run_with_unchanged_inputs(spark, tmp_path):
    input_path, calls = tmp_path / "input.txt", []
    input_path.write_text("one")

    def run_once(succeed: bool, **settings) -> bool:
        """Simulate a run and return whether its first stage was executed."""
        calls.clear()
        run = StagedRun(spark, str(tmp_path / "out"), [str(input_path)], **settings)
        run.stage("first", lambda: calls.append(True))
        run.__exit__(None if succeed else RuntimeError, None, None)
        return bool(calls)

    assert [
        run_once(False),
        run_once(True),
        run_once(False),
        run_once(False, seed=1),
    ] == [True, False, True, True]
    input_path.write_text("another")
    assert run_once(False, seed=1)


def test_log_build_resumes_and_exports_sorted_rows(
    spark, messy_dir, tmp_path, monkeypatch, any_limits
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(building, "export_csv", stop)
        building.build_clean_event_log(spark, messy_dir, str(tmp_path))
    clean_df = building.build_clean_event_log(spark, messy_dir, str(tmp_path))
    assert count_versions(
        spark, tmp_path, "case_ids", "raw_log", "clean_log", "clean_log_csv"
    ) == [1, 1, 1, 1]
    assert_matches_sql(clean_df, messy_dir, building_sql.CLEAN_LOG)
    assert_matches_sql(
        read_stage(spark, tmp_path, "raw_log"), messy_dir, building_sql.RAW_LOG
    )

    rows = read_exported_rows(spark, tmp_path / "clean_log_csv")
    sort_keys = [(int(row["stay_id"]), row["timestamps"] or "last") for row in rows]
    assert (
        sort_keys == sorted(sort_keys)
        and len(rows) == clean_df.count()
        and tuple(rows[0]) == LOG_COLUMNS
    )
    activity_counts = Counter(row["activity"] for row in rows)
    report = dict(to_tuples(read_stage(spark, tmp_path, "arrivals_and_discharges")))
    assert len(report) == 2 and report.items() <= activity_counts.items()


def test_invalid_input_schema_fails_fast(spark, small_dir, tmp_path):
    for name, df in read_sources(spark, small_dir).items():
        df.withColumn("acuity", lit("3")).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with pytest.raises(SchemaError, match="acuity is string, not int"):
        building.build_clean_event_log(spark, str(tmp_path))
    for study in (cohorts.run_cohort_study, discovery.run_mining_study):
        with pytest.raises(SchemaError, match="activity, timestamps"):
            study(spark, log_path=str(tmp_path / "triage.parquet"))


def test_cohort_and_mining_studies_end_to_end_from_csv(
    spark, small_dir, tmp_path, monkeypatch
):
    for name, columns in SOURCE_COLUMNS.items():
        write_csv(
            pq.read_table(f"{small_dir}/{name}.parquet", columns=list(columns)),
            tmp_path / f"{name}.csv",
        )
    clean_df = building.build_clean_event_log(
        spark, str(tmp_path), str(tmp_path / "log"), source_format="csv"
    )
    assert_matches_sql(clean_df, small_dir, building_sql.CLEAN_LOG)

    def run_study(job, log_dir: str, out_dir: str):
        return job(
            spark,
            output_dir=str(tmp_path / out_dir),
            log_path=str(tmp_path / log_dir),
            log_format="csv",
        ).collect()

    case_mix = run_study(cohorts.run_cohort_study, "log/clean_log_csv", "cohorts")
    zone_rows = read_exported_rows(spark, tmp_path / "cohorts/los_zones_csv")
    zone_counts = Counter({row["stay_id"]: row["zone"] for row in zone_rows}.values())
    assert {
        row.value: row.n_cases for row in case_mix if row.attribute == "zone"
    } == zone_counts
    assert_same_rows(
        run_study(cohorts.run_cohort_study, "cohorts/crowding_csv", "again"), case_mix
    )
    log_rows = read_exported_rows(spark, tmp_path / "log/clean_log_csv")
    assert all(
        log_rows[int(row["event_id"]) - 1].items() <= row.items() for row in zone_rows
    )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(discovery, "_store_inductive", stop)
        run_study(discovery.run_mining_study, "cohorts/los_zones_csv", "mining")
    scores = run_study(discovery.run_mining_study, "cohorts/los_zones_csv", "mining")
    assert [(row.num_traces, row.n_events) for row in scores] == [
        (zone_counts.total(), len(zone_rows))
    ] * 3
    stages = ["alpha/places", "heuristics/scores", "inductive/scores"]
    assert count_versions(spark, tmp_path / "mining", *stages) == [1, 1, 1]


def test_cohort_study_reruns_only_incomplete_exports(
    spark, messy_dir, tmp_path, monkeypatch, capsys, any_limits
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(cohorts, "_export_crowding", stop)
        cohorts.run_cohort_study(spark, messy_dir, str(tmp_path))
    cohorts.run_cohort_study(spark, messy_dir, str(tmp_path))
    assert count_versions(
        spark, tmp_path, "acuity_3_csv", "los_zones_csv", "crowding_csv"
    ) == [1, 1, 1]

    expected_complaints = run_sql(
        messy_dir,
        f"SELECT event_id::VARCHAR, coalesce(chiefcomplaint, '') FROM ({cohorts_sql.ACUITY_COHORT})",
    )
    exported = [
        (row["event_id"], row["chiefcomplaint"])
        for row in read_exported_rows(spark, tmp_path / "acuity_3_csv")
    ]
    assert_same_rows(exported, to_tuples(expected_complaints))
    crowded = read_exported_rows(spark, tmp_path / "crowding_csv")
    expected = run_sql(messy_dir, cohorts_sql.CROWDED_EVENTS)
    assert tuple(crowded[0]) == (
        "event_id",
        *LOG_COLUMNS,
        *ZONE_COLUMNS,
        "concurrency",
        "crowded_flag",
    )
    stderr = capsys.readouterr().err
    assert (
        len(crowded) == expected.num_rows
        and f"crowded from {expected['threshold'][0]} patients" in stderr
    )
    assert all(
        f"event_id={event_id}," in stderr
        for event_id in sorted(expected["event_id"].to_pylist())[:5]
    )


def test_sampled_cohort_study_includes_only_sampled_stays(spark, small_dir, tmp_path):
    report = cohorts.sample_log_to_event_budget(
        spark, small_dir, str(tmp_path), event_budget=1_000
    ).collect()
    cohorts.run_cohort_study(spark, small_dir, str(tmp_path), event_budget=1_000)
    sampled_ids = {
        row.event_id for row in read_stage(spark, tmp_path, "sampled_log").collect()
    }
    assert {
        int(row["event_id"])
        for row in read_exported_rows(spark, tmp_path / "los_zones_csv")
    } == sampled_ids
    assert len(sampled_ids) == sum(row.sampled_events for row in report)
    for row in report:
        assert row.fraction == 1_000 / sum(stratum.n_events for stratum in report)
        assert row.sampled_cases == round(row.fraction * row.n_cases)


def test_log_within_event_budget_is_not_downsampled(spark, messy_dir, empty_dir):
    for row in cohorts.sample_log_to_event_budget(spark, messy_dir).collect():
        assert (row.fraction, row.sampled_cases, row.sampled_events) == (
            1,
            row.n_cases,
            row.n_events,
        )
    assert cohorts.sample_log_to_event_budget(spark, empty_dir).count() == 0


def test_stratified_sample_has_exact_quotas_and_complete_stays(
    spark, messy_dir, tmp_path, any_limits
):
    cases = cohorts.stratified_case_sample(spark, messy_dir, str(tmp_path)).collect()
    sizes = Counter(row.acuity_case for row in cases)
    sampled = Counter(row.acuity_case for row in cases if row.sampled)
    for row in cases:
        assert row.stratum_size == sizes[row.acuity_case]
        assert row.quota == sampled[row.acuity_case] == round(row.stratum_size / 4)
    events_per_stay = Counter(
        row.stay_id for row in read_stage(spark, tmp_path, "sampled_log").collect()
    )
    assert events_per_stay == {
        row.stay_id: row.n_events for row in cases if row.sampled
    }


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    def sample_ids(cases_df, seed: int) -> set[int]:
        flagged_df = stratified_case_sample(
            cases_df.withColumn("stratum", lit(1)), ["id"], "stratum", 0.25, seed
        )
        return {row.id for row in flagged_df.where("sampled").collect()}

    baseline_ids = sample_ids(spark.range(4_000), 42)
    assert baseline_ids == sample_ids(spark.range(3_999, -1, -1).repartition(5), 42)
    assert 200 < len(baseline_ids & sample_ids(spark.range(4_000), 43)) < 300
    assert 450 < sum(case_id < 2_000 for case_id in baseline_ids) < 550


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a ,"\\\n\r\t#\x00é\ufeff', k=rng.randint(1, 6)))
        for _ in range(5_000)
    ]
    df = create_small_df(
        spark,
        [(row_id, text, text) for row_id, text in enumerate(texts)],
        "id long, a string, b string",
    )
    assert_same_rows(
        read_event_log(spark, export_csv(df, tmp_path, "texts"), df.schema, "\n"),
        to_tuples(df),
    )


def test_reads_csv_with_explicit_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(
        'stay_id,acuity,timestamps\n30000000001,3.0000,2024-03-10 02:30:00\n2,,"2024-03-10 03:00:00"\n'
    )
    explicit_df = read_csv(
        spark, str(path), build_schema(["stay_id", "acuity", "timestamps"])
    )
    assert explicit_df.first() == (30_000_000_001, 3, "2024-03-10 02:30:00")
    inferred_df = read_event_log(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
    ]
    assert str(to_tuples(inferred_df)[0][2]) == "2024-03-10 02:30:00"


def test_revision_upserts_are_order_independent_and_idempotent(
    spark, messy_dir, tmp_path
):
    store = StayStore(spark, str(tmp_path))
    store.reset(read_table(spark, messy_dir, "edstays"))
    revisions_desc = to_tuples(
        read_table(spark, messy_dir, "stay_revisions").orderBy(
            desc("revised_at"), desc("revision_id")
        )
    )
    for batch in (revisions_desc[:12], revisions_desc[12:], revisions_desc[5:20]):
        store.apply(create_small_df(spark, batch, REVISION_SCHEMA))
    assert_matches_sql(store.read(), messy_dir, building_sql.REVISED_STAYS)


def test_refresh_is_idempotent_and_writes_only_revised_stays(
    spark, messy_dir, tmp_path
):
    building.refresh_log_after_revisions(spark, messy_dir, str(tmp_path))
    log_table = KeyedTable(spark, str(tmp_path / "clean_log"), LOG_SCHEMA, ["stay_id"])
    revisions_df = read_table(spark, messy_dir, "stay_revisions")
    refresh_log(log_table, read_sources(spark, messy_dir), revisions_df)
    assert_matches_sql(log_table.read(), messy_dir, building_sql.REFRESHED_LOG)
    assert_matches_sql(log_table.read(before=1), messy_dir, building_sql.CLEAN_LOG)
    assert (
        read_stage(spark, tmp_path, "clean_log/changes/2")
        .join(revisions_df, "stay_id", "left_anti")
        .count()
        == 0
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key long, value string", ["key"], max_changes=1
    )
    expected = {}
    for batch_id, change in enumerate(
        [{1: "ab", 2: "c"}, {1: "d", 3: "e"}, {2: ""}, {3: "", 2: "ff"}]
    ):
        batch_df = create_small_df(
            spark,
            [(key, value) for key in change for value in change[key]],
            table.schema,
        )
        table.replace(
            batch_df, batch_id, keys=create_small_df(spark, zip(change), "key long")
        )
        expected |= change
        assert_same_rows(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "0",
        "2",
    ]


def test_cli_exposes_all_jobs(spark, small_dir, tmp_path):
    parser = build_parser()
    assert all(name in parser.format_help() for name in find_jobs())
    result_dir = str(tmp_path / "result")
    main(
        [
            "filter_activities",
            "--data-dir",
            small_dir,
            "--labels",
            "x",
            "y",
            "--result-dir",
            result_dir,
        ]
    )
    assert to_tuples(spark.read.parquet(result_dir).select("skeleton")) == [("",)]
    args = parser.parse_args(
        ["run_cohort_study", "--log-path", "log", "--event-budget", "10"]
    )
    assert (args.job, args.event_budget, args.seed) == (
        cohorts.run_cohort_study,
        10,
        42,
    )
