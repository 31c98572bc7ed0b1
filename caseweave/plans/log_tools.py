"""Jobs that clean, convert and profile an event log."""

from pyspark.sql import DataFrame, SparkSession

from caseweave.activities import ENTER
from caseweave.functions.times import parse_timestamp
from caseweave.operators import event_log, sketches, statistics
from caseweave.operators.cases import drop_before_start
from caseweave.operators.reports import merge_reports
from caseweave.operators.skew import repartition_small_scan
from caseweave.plans.inputs import read_stay_log
from caseweave.sources.csv import WRITE_OPTIONS, export_csv, read_event_log
from caseweave.sources.schemas import COLUMN_TYPES, LOG_ATTRIBUTES
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.sources.tables import read_table, write_stage


def drop_events_before_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events timestamped before their stay's arrival."""
    filtered_log = drop_before_start(read_stay_log(spark, data_dir), ENTER)
    return filtered_log.events.selectExpr(
        "event_id", "stay_id", "ts AS timestamps", "activity"
    )


def log_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log to CSV and read it back with the same schema. Lossless except that empty strings become null."""
    log = repartition_small_scan(read_table(spark, data_dir, "eventlog")).withColumn(
        "timestamps", parse_timestamp("timestamps")
    )
    path = export_csv(
        log, resolve_output_dir(spark, output_dir, "log-export"), "event_log_csv"
    )
    return read_event_log(spark, path, log.schema, WRITE_OPTIONS["lineSep"])


def log_attributes_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the log's numeric attributes to strings, for tools that only accept string attributes."""
    numeric_columns = [name for name in LOG_ATTRIBUTES if name in COLUMN_TYPES]
    return event_log.cast_attributes_to_string(
        read_table(spark, data_dir, "eventlog").select("event_id", *numeric_columns),
        keep=["event_id"],
    )


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a deterministic position within its stay and in the whole log, sorted by stay and by time."""
    return event_log.add_event_positions(read_stay_log(spark, data_dir)).selectExpr(
        "event_id",
        "stay_id",
        "ts AS timestamps",
        "case_position",
        "log_position",
        "time_position",
    )


def collapse_simultaneous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows with the same stay, activity and timestamp (e.g. a medication list) to avoid inflating loop counts."""
    return event_log.collapse_simultaneous(
        read_stay_log(spark, data_dir), "event_id", "name"
    ).selectExpr(
        "event_id",
        "stay_id",
        "activity",
        "ts AS timestamps",
        "n_rows",
        "IF(size(name) > 0, array_join(name, '|'), NULL) AS names",
    )


def profile_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an exported log's patient, stay, event and activity counts, plus trace length and duration statistics."""
    log = read_stay_log(spark, data_dir)
    case_sizes = materialize(statistics.case_sizes(log))
    reports = [
        statistics.log_summary(log),
        statistics.events_per_case_stats(case_sizes),
        statistics.case_duration_stats(case_sizes),
    ]
    return merge_reports(reports, [])


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, stays and repetitions per activity, e.g. to reconcile arrivals with discharges."""
    return statistics.activity_profile(read_stay_log(spark, data_dir))


def approx_log_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches to `daily_summaries` and estimate daily, monthly and overall stay and patient counts."""
    daily_sketches = sketches.daily_summaries(read_stay_log(spark, data_dir))
    return sketches.estimate_periods(
        write_stage(
            daily_sketches,
            resolve_output_dir(spark, output_dir, "log-profile"),
            "daily_summaries",
        )
    )
