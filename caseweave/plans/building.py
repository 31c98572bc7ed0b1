"""Jobs that load the source tables and build, validate and maintain the event log."""

import logging
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from caseweave.activities import ACTIVITIES, DISCHARGE, ENTER
from caseweave.concurrency import run_concurrently
from caseweave.functions.times import elapsed_time
from caseweave.operators import log_build, statistics
from caseweave.operators.event_log import as_event_log
from caseweave.operators.log_build import STAY_KEY
from caseweave.operators.reports import merge_reports, union_all
from caseweave.operators.revisions import StayStore, refresh_log
from caseweave.operators.skew import SkewedKeys, fits_broadcast, salted_join
from caseweave.operators.source_audit import audit_sources
from caseweave.operators.stays import is_triaged, with_zones
from caseweave.sources.csv import export_csv, read_source_tables
from caseweave.sources.deliveries import load_deliveries
from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.schemas import LOG_SCHEMA, SOURCE_COLUMNS
from caseweave.sources.staged_run import StagedRun
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.sources.tables import (
    read_sources,
    read_table,
    create_small_df,
    write_stage,
)

logger = logging.getLogger(__name__)


def load_source_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV records into six typed tables and a quarantine table. Returns every line with its `status`."""
    lines = read_table(spark, data_dir, "source_lines")
    return load_deliveries(
        lines, resolve_output_dir(spark, output_dir, "source-tables")
    )


def extract_case_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "patient_flow",
) -> DataFrame:
    """Overwrite the catalog table `<namespace>.case_ids`, which maps each stay to its patient and admission."""
    case_ids = log_build.case_ids(read_table(spark, data_dir, "edstays"))
    return write_stage(
        case_ids,
        resolve_output_dir(spark, output_dir, "case-ids"),
        "case_ids",
        namespace=namespace,
    )


def _activity_table_name(activity: str) -> str:
    return "activities/" + activity.lower().replace(" ", "_")


def build_activity_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one event table per activity. Returns per-activity counts, including events past the discharge cutoff."""
    output_dir = resolve_output_dir(spark, output_dir, "activity-tables")
    tables = read_sources(spark, data_dir)
    skewed_stays = log_build.find_skewed_stays(tables)
    written_tables = run_concurrently(
        {
            activity: partial(
                write_stage, events, output_dir, _activity_table_name(activity)
            )
            for activity, events in log_build.activity_tables(
                tables, skewed_stays
            ).items()
        }
    )
    event_dfs = [
        events.selectExpr("activity", "stay_id", "timestamps IS NULL AS is_untimed")
        for events in written_tables.values()
    ]
    chart_events = log_build.join_chart_to_registrations(
        log_build.union_labelled_charts(tables),
        log_build.build_registration_lookup(tables["edstays"]),
        skewed_stays,
    )
    late_events = chart_events.where(log_build.is_late()).selectExpr(
        "activity", "true AS is_cut"
    )
    all_activities = create_small_df(
        spark, [(activity,) for activity in ACTIVITIES], "activity string"
    )
    return (
        union_all([*event_dfs, late_events, all_activities])
        .groupBy("activity")
        .agg(
            count("is_untimed").alias("n_events"),
            count_distinct("stay_id").alias("n_cases"),
            count_if("is_untimed").alias("n_untimed"),
            count_if("is_cut").alias("n_cut"),
        )
    )


def build_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 31-column event log of all stays, valid or not, sorted by stay and time."""
    output_dir = resolve_output_dir(spark, output_dir, "event-log")
    # A global sort samples its input first. Writing a staging table avoids running the joins twice.
    staged_log = write_stage(
        log_build.build_event_log(read_sources(spark, data_dir)),
        output_dir,
        "all_activities",
    )
    return write_stage(
        log_build.sort_built_log(staged_log, staged_log.count()),
        output_dir,
        "event_log",
    )


def _build_in_stages(
    run: StagedRun, tables: log_build.Tables, heavy: SkewedKeys
) -> DataFrame:
    stage_dfs = {
        _activity_table_name(activity): events
        for activity, events in log_build.activity_tables(tables, heavy).items()
    }
    stage_dfs["case_ids"] = log_build.case_ids(tables["edstays"])
    written_tables = run_concurrently(
        {name: partial(run.table, name, df) for name, df in stage_dfs.items()}
    )
    case_ids = written_tables.pop("case_ids")
    events = union_all(written_tables.values()).where("stay_id IS NOT NULL")
    # Events of a valid stay with a single `case_ids` row need no correction. The lookup holds only the remaining
    # stays, so the log is shuffled only if there are too many of them to broadcast.
    validity = log_build.stay_bounds(tables["edstays"]).selectExpr(
        "stay_id", "is_valid IS TRUE AS is_valid"
    )
    anomalous_stays = validity.join(
        case_ids.groupBy(*STAY_KEY).count(), STAY_KEY
    ).where("count > 1 OR NOT is_valid")
    anomalous_stays = materialize(
        case_ids.join(anomalous_stays, STAY_KEY).selectExpr(
            "stay_id", "hadm_id AS _hadm_id", "is_valid"
        )
    )
    admission_id = expr("IF(is_valid IS NULL, hadm_id, _hadm_id)")
    resolved_columns = {
        "hadm_id": admission_id,
        "is_valid": expr("is_valid IS NOT FALSE"),
    }
    if fits_broadcast(anomalous_stays):
        joined = events.join(broadcast(anomalous_stays), STAY_KEY, "left").withColumns(
            resolved_columns
        )
    else:
        joined = run.table(
            "matched_events",
            salted_join(events, anomalous_stays, STAY_KEY, "left", heavy).withColumns(
                resolved_columns
            ),
        )
    logs = {"raw_log": joined, "clean_log": joined.where("is_valid")}
    write_tasks = {
        name: partial(run.table, name, log_build.align_to_log_schema(df))
        for name, df in logs.items()
    }
    return run_concurrently(write_tasks)["clean_log"]


def build_clean_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    split_files: bool = False,
) -> DataFrame:
    """Run the full build from six 'parquet' or 'csv' source tables and return the event log of valid stays.

    Writes `case_ids`, `activities/*`, `raw_log`, `clean_log`, the `arrivals_and_discharges` report and the sorted
    export `clean_log_csv`. An interrupted run resumes at its first incomplete stage; a rerun overwrites all outputs.
    `split_files` reads each CSV file with multiple tasks, and rejects files with line breaks inside quoted fields.
    """
    output_dir = resolve_output_dir(spark, output_dir, "clean-event-log")
    readers = {
        "parquet": partial(read_sources, check=True),
        "csv": partial(read_source_tables, split_files=split_files),
    }
    tables = readers[source_format](spark, data_dir)
    with StagedRun(
        spark,
        output_dir,
        [f"{data_dir}/{name}.{source_format}" for name in SOURCE_COLUMNS],
    ) as run:
        skewed_stays = log_build.find_skewed_stays(tables)
        clean_log = _build_in_stages(run, tables, skewed_stays)
        log = as_event_log(clean_log, "stay_id", "activity", "timestamps")
        arrival_discharge_counts = statistics.activity_counts(log, [ENTER, DISCHARGE])
        sorted_log = log_build.sort_built_log(clean_log, skewed_stays.n_rows)
        export_task = partial(
            export_csv, sorted_log, output_dir, "clean_log_csv", skewed_stays.n_rows
        )
        final_stages = {
            "report": partial(
                run.table, "arrivals_and_discharges", arrival_discharge_counts
            ),
            "export": partial(run.stage, "clean_log_csv", export_task),
        }
        report = run_concurrently(final_stages)["report"]
    logger.info(
        "Arrivals against discharges in the clean log: %s", dict(report.collect())
    )
    return clean_log


def profile_log_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the built log's size, case lengths and case durations before ('raw') and after ('clean') cleaning.

    The 'raw' patient count includes all registered patients, even those whose rows produce no events.
    """
    tables = read_sources(spark, data_dir)
    skewed_stays = log_build.find_skewed_stays(tables)
    raw_log = log_build.build_event_log(tables, heavy=skewed_stays).select(
        "stay_id", "subject_id", "activity", "timestamps"
    )
    validity = log_build.stay_bounds(tables["edstays"]).select("stay_id", "is_valid")
    time_bounds = [
        F.min("timestamps").alias("first"),
        F.max("timestamps").alias("last"),
    ]
    activity_stats = raw_log.groupBy("stay_id", "subject_id", "activity").agg(
        count("*").alias("count"), *time_bounds
    )
    stats_by_stage = materialize(activity_stats.join(validity, STAY_KEY)).withColumn(
        "stage", expr("explode(IF(is_valid, array('raw', 'clean'), array('raw')))")
    )
    duration = elapsed_time(F.min("first"), F.max("last")).alias("duration_s")
    case_stats = materialize(
        stats_by_stage.groupBy("stage", "stay_id").agg(
            F.sum("count").alias("n_events"), duration
        )
    )
    counts = statistics.summarize_counts(
        stats_by_stage, STAY_KEY, ["stage"], n_arrivals=ENTER, n_discharges=DISCHARGE
    )
    # Only the 'raw' patient count appears in two reports; the count of registered patients is the larger one.
    reports = [
        counts,
        statistics.patient_count(tables["edstays"]).withColumn("stage", lit("raw")),
        statistics.events_per_case_stats(case_stats, ["stage"]),
        statistics.case_duration_stats(case_stats, ["stage"]),
        create_small_df(spark, [("clean",)], "stage string"),
    ]
    return merge_reports(reports, ["stage"]).fillna(0, counts.columns[1:])


def discharges_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join primary diagnoses to discharges. Stays with only secondary diagnoses are kept and flagged as `rescued`."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("edstays", "diagnosis")
    }
    discharges = log_build.discharge_events(tables["edstays"])
    skewed_stays = log_build.find_skewed_stays(tables)
    joined = log_build.attach_primary_diagnosis(
        discharges, tables["diagnosis"], keep_unmatched=True, heavy=skewed_stays
    )
    return joined.drop("activity")


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source table, the rows that the log build would drop, duplicate or misplace."""
    return audit_sources(read_sources(spark, data_dir))


def merge_stay_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Write the stays and merge the revision feed into them, batched in order of receipt. Returns the merged table."""
    store = StayStore(
        spark, f"{resolve_output_dir(spark, output_dir, 'revised-stays')}/stays"
    )
    store.reset(read_table(spark, data_dir, "edstays"))
    revisions = read_table(spark, data_dir, "stay_revisions")
    batch_boundaries = revisions.approxQuantile(
        "revision_id", [batch / n_batches for batch in range(1, n_batches)], 0.01
    )
    for low, high in pairwise([float("-inf"), *batch_boundaries, float("inf")]):
        store.apply(
            revisions.where((col("revision_id") > low) & (col("revision_id") <= high))
        )
    return store.read()


def refresh_log_after_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean log, then refresh it incrementally by rebuilding only revised stays. Returns the updated log."""
    tables = read_sources(spark, data_dir)
    skewed_stays = log_build.find_skewed_stays(tables)
    log_table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'refreshed-log')}/clean_log",
        LOG_SCHEMA,
        STAY_KEY,
    )
    log_table.write_snapshot(
        log_build.build_event_log(tables, clean=True, heavy=skewed_stays),
        log_table.next_batch(),
    )
    refresh_log(
        log_table, tables, read_table(spark, data_dir, "stay_revisions"), skewed_stays
    )
    return log_table.read()


def zone_counts_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid stays in each acuity by length-of-stay zone, without building the log.

    A stay with only secondary diagnoses has no discharge in the log, so it counts as prolonged here too.
    """
    stays = log_build.stay_bounds(read_table(spark, data_dir, "edstays")).where(
        "is_valid"
    )
    acuities = (
        read_table(spark, data_dir, "triage")
        .groupBy("stay_id")
        .agg(F.min("acuity").alias("acuity_case"))
    )
    diagnosed_stays = log_build.diagnosed_stays(
        read_table(spark, data_dir, "diagnosis")
    )
    triaged_stays = stays.join(acuities.where(is_triaged()), "stay_id").join(
        diagnosed_stays, "stay_id", "left"
    )
    zoned = with_zones(
        triaged_stays.withColumn(
            "departure", expr("IF(has_primary IS FALSE, NULL, departure)")
        )
    )
    return statistics.attribute_distribution(zoned, "zone").withColumnRenamed(
        "case_share", "share"
    )
