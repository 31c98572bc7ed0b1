"""Jobs that build process maps and compare them across cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from caseweave.activities import (
    DISCHARGE,
    DISPENSATION,
    ENTER,
    TRIAGE,
    VITAL_SIGN_CHECK,
)
from caseweave.operators import markov, timing
from caseweave.operators import process_map as maps
from caseweave.operators.cases import activity_case_attribute, filter_cohort
from caseweave.operators.event_log import EventLog, as_event_log, parse_time_column
from caseweave.operators.occupancy import flag_crowded
from caseweave.operators.percentiles import (
    histogram,
    non_null_count,
    summarize_histogram,
)
from caseweave.operators.stays import (
    is_triaged,
    stays_with_concurrency,
    filter_triaged,
    zoned_stays,
)
from caseweave.plans.inputs import (
    BY_ACUITY,
    BY_PATHWAY,
    read_pathway_log,
    read_stay_log,
)
from caseweave.sources.storage import materialize
from caseweave.sources.tables import get_table_path


def process_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient flow process map: each start, step and end edge with its frequency and waiting time."""
    return maps.performance_map(read_stay_log(spark, data_dir)).select(
        *maps.EDGE_COLUMNS, "n", "n_cases", "mean_gap_s", "median_gap_s"
    )


def process_map_by_acuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one process map per acuity level, matching what a process mining tool shows for that cohort's export."""
    edges = maps.performance_map(
        filter_triaged(read_stay_log(spark, data_dir)), BY_ACUITY
    )
    return edges.select(
        *BY_ACUITY, *maps.EDGE_COLUMNS, "n", "n_cases", "mean_gap_s", "median_gap_s"
    )


def generic_log_process_map(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    case: Sequence[str] = ("user_id",),
    activity: str = "event_type",
    time: str = "ts",
    tie_break: Sequence[str] = ("event_id", "event_type"),
    daily_cases: bool = True,
) -> DataFrame:
    """Build a process map from the timestamped rows of any table. By default there is one case per user per day."""
    # The row index breaks ties between exact duplicates, so even a large group of them can be split into segments.
    events = spark.read.parquet(get_table_path(data_dir, table)).withColumn(
        "file_row", col("_metadata.row_index")
    )
    events = events.withColumn("ts", parse_time_column(events, time)).where(
        "ts IS NOT NULL"
    )
    if daily_cases:
        events = events.withColumn("case_day", col("ts").cast("date"))
        case = [*case, "case_day"]
    log = as_event_log(events, case, activity, "ts", [*tie_break, "file_row"])
    return maps.performance_map(log).select(
        *maps.EDGE_COLUMNS, "n", "n_cases", "median_gap_s"
    )


def transition_times_by_acuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive activities per acuity level, e.g. between vital-sign checks."""
    return maps.transition_times(
        filter_triaged(read_stay_log(spark, data_dir)), BY_ACUITY
    )


def approx_transition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 waiting times for each edge of the process map."""
    return maps.transition_quantiles(
        read_stay_log(spark, data_dir), {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    )


def self_loop_rates_by_acuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per acuity level, the share of stays and of events in which an activity directly follows itself."""
    rates = maps.self_loop_rate(
        filter_triaged(read_stay_log(spark, data_dir)), BY_ACUITY
    )
    return rates.select(
        *BY_ACUITY,
        "activity",
        "n_cases",
        "loop_cases",
        "case_rate",
        "n_events",
        "n_loops",
        "event_rate",
    )


def triage_to_discharge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per acuity level, the share of stays in which discharge directly follows triage."""
    return maps.path_rate(
        filter_triaged(read_stay_log(spark, data_dir)), TRIAGE, DISCHARGE, BY_ACUITY
    )


def _compare_stay_cohorts(
    log: EventLog, stays: DataFrame, cohort_column: str, a: str, b: str
) -> DataFrame:
    comparison = maps.compare_cohorts(
        filter_cohort(
            log, stays.select("stay_id", cohort_column), cohort_column, [a, b]
        ),
        cohort_column,
        a,
        b,
    )
    column_renames = {
        "share_a": f"share_{a}",
        "share_b": f"share_{b}",
        "median_a_s": f"median_{a}_s",
        "median_b_s": f"median_{b}_s",
    }
    return comparison.withColumnsRenamed(
        {old: new.lower() for old, new in column_renames.items()}
    )


def compare_zones_q1_q4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare process map edges between high-acuity stays of normal (Q1) and prolonged (Q4) length."""
    log = read_stay_log(spark, data_dir)
    return _compare_stay_cohorts(log, zoned_stays(log), "zone", "Q1", "Q4")


def compare_home_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare process map edges between patients discharged home and admitted patients."""
    log = read_stay_log(spark, data_dir)
    return _compare_stay_cohorts(
        log,
        activity_case_attribute(log, DISCHARGE, "disposition"),
        "disposition_case",
        "HOME",
        "ADMITTED",
    )


def compare_calm_crowded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare process map edges between stays in an uncrowded ('calm') and a crowded department."""
    log = read_stay_log(spark, data_dir)
    stays, _ = flag_crowded(stays_with_concurrency(log))
    labelled_stays = stays.withColumn(
        "load", expr("IF(crowded_flag, 'crowded', 'calm')")
    )
    return _compare_stay_cohorts(log, labelled_stays, "load", "calm", "crowded")


def bottleneck_edges(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the `top` transitions by total time in each acuity/length-of-stay zone."""
    log = read_stay_log(spark, data_dir)
    ranked_edges = maps.find_bottlenecks(
        log.join_cases(zoned_stays(log).select("stay_id", "zone")), ["zone"], top
    )
    return ranked_edges.select(
        "zone",
        "edge_rank",
        "src",
        "dst",
        "n",
        col("total_s").cast("long"),
        "time_share",
    )


def eventually_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one activity eventually follows another within a stay, with the mean time between them."""
    return maps.eventually_follows(read_stay_log(spark, data_dir))


def weekly_process_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the patient flow process map."""
    return maps.weekly_drift(read_stay_log(spark, data_dir))


def expected_time_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining steps and seconds after each activity from each pathway's process map."""
    return markov.expected_remaining_steps_and_time(
        read_pathway_log(spark, data_dir), BY_PATHWAY
    )


def trace_anomaly_scores(
    spark: SparkSession, data_dir: str, unusual_below: float = 0.01
) -> DataFrame:
    """Compute an anomaly score per stay, and flag stays with a transition probability below `unusual_below`."""
    scores = markov.score_trace_anomalies(read_stay_log(spark, data_dir))
    return scores.withColumn("is_unusual", col("lowest_probability") < unusual_below)


def treatment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and median duration of dispensation/vital-sign check cycles per acuity level."""
    log = read_stay_log(spark, data_dir)
    stays = activity_case_attribute(log, TRIAGE, "acuity").where(is_triaged())
    cycles = materialize(
        timing.action_check_cycles(
            log.join_cases(stays), DISPENSATION, VITAL_SIGN_CHECK, BY_ACUITY
        )
    )
    cycle_stats = summarize_histogram(
        histogram(cycles, "cycle_s", BY_ACUITY),
        BY_ACUITY,
        {"median_cycle_s": 0.5},
        non_null_count().alias("n_cycles"),
    )
    return (
        stays.groupBy(*BY_ACUITY)
        .agg(count("*").alias("n_cases"))
        .join(
            cycles.groupBy(*BY_ACUITY).agg(
                count_distinct("stay_id").alias("cycle_cases")
            ),
            BY_ACUITY,
            "left",
        )
        .join(cycle_stats, BY_ACUITY, "left")
        .fillna(0, ["cycle_cases", "n_cycles"])
    )


def time_to_first_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the waiting time from arrival to the first occurrence of each other activity, per acuity level."""
    log = read_stay_log(spark, data_dir)
    wait_times = timing.first_event_wait_times(
        log.join_cases(zoned_stays(log).select("stay_id", "arrival", *BY_ACUITY)),
        "arrival",
        BY_ACUITY,
    )
    group_keys = [*BY_ACUITY, "activity"]
    percentiles = {"median_wait_min": 0.5, "p90_wait_min": 0.9}
    summary = summarize_histogram(
        histogram(wait_times, "wait_min", group_keys),
        group_keys,
        percentiles,
        non_null_count().alias("n_cases"),
    )
    # Every stay with an arrival has a waiting time for the arrival event itself, so the max count is their total.
    n_arrived = F.max("n_cases").over(Window.partitionBy(*BY_ACUITY))
    return summary.select(
        *group_keys,
        "n_cases",
        (col("n_cases") / n_arrived).alias("case_share"),
        *percentiles,
    ).where(col("activity") != ENTER)
