"""Summary statistics and distributions for an event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from caseweave.functions.numbers import rounded_mean, share_of_total, total
from caseweave.functions.times import elapsed_time
from caseweave.operators.event_log import EventLog, filter_activities
from caseweave.operators.percentiles import (
    histogram,
    non_null_count,
    non_null_mean,
    summarize_histogram,
    weighted_count_if,
)


def patient_count(df: DataFrame, patient_col: str = "subject_id") -> DataFrame:
    """Return one row with `n_patients`, the number of distinct non-null patients in any table."""
    return df.agg(count_distinct(patient_col).alias("n_patients"))


def log_summary(
    log: EventLog,
    by: Sequence[str] = (),
    patient_col: str = "subject_id",
    **counted_activities: str
) -> DataFrame:
    """Return exact counts of patients, cases, events, activities and each named activity. `by` must be in the case key."""
    counts = log.events.groupBy(*log.case, patient_col, "activity").count()
    return summarize_counts(counts, log.case, by, patient_col, **counted_activities)


def summarize_counts(
    counts: DataFrame,
    case: Sequence[str],
    by: Sequence[str],
    patient_col: str = "subject_id",
    **counted_activities: str
) -> DataFrame:
    """Compute the `log_summary` from events pre-aggregated to a `count` per case, patient and activity."""
    return counts.groupBy(*by).agg(
        count_distinct(patient_col).alias("n_patients"),
        count_distinct(*case).alias("n_cases"),
        total("count").alias("n_events"),
        count_distinct("activity").alias("n_activities"),
        *[
            total(when(col("activity") == activity, col("count"))).alias(name)
            for name, activity in counted_activities.items()
        ],
    )


def activity_counts(
    log: EventLog, activities: Sequence[str] | None = None
) -> DataFrame:
    """Count events per activity, optionally restricted to `activities`."""
    filtered_log = log if activities is None else filter_activities(log, activities)
    return filtered_log.events.groupBy("activity").agg(count("*").alias("n_events"))


def case_sizes(log: EventLog) -> DataFrame:
    """Return each case's `n_events` and `duration_s`, measured from its earliest to its latest event of any activity."""
    return log.events.groupBy(*log.case).agg(
        count("*").alias("n_events"),
        elapsed_time(F.min("ts"), F.max("ts")).alias("duration_s"),
    )


def events_per_case_stats(sizes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the min, max, mean (to two decimals) and median events per case from a `case_sizes` table."""
    return summarize_histogram(
        histogram(sizes, "n_events", by),
        by,
        {"median_events": 0.5},
        F.min("value").alias("min_events"),
        F.max("value").alias("max_events"),
        rounded_mean(col("value"), weight=col("weight")).alias("mean_events"),
    )


def case_duration_stats(sizes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the min, max, mean and median case duration in seconds from a `case_sizes` table."""
    return summarize_histogram(
        histogram(sizes, "duration_s", by),
        by,
        {"median_duration_s": 0.5},
        F.min("value").alias("min_duration_s"),
        F.max("value").alias("max_duration_s"),
        non_null_mean().alias("mean_duration_s"),
    )


def attribute_distribution(
    cases: DataFrame,
    attribute: str,
    group_cols: Sequence[str] = (),
    events: str | None = None,
) -> DataFrame:
    """Count cases per non-null attribute value and compute their `case_share` within each `group_cols` group.

    If `events` names a column of per-case event counts, the event-weighted distribution is included too.
    """
    counts = [count("*").alias("n_cases")] + (
        [F.sum(events).alias("n_events")] if events else []
    )
    shares = {"case_share": share_of_total("n_cases", group_cols)} | (
        {"event_share": share_of_total("n_events", group_cols)} if events else {}
    )
    return (
        cases.where(col(attribute).isNotNull())
        .groupBy(*group_cols, attribute)
        .agg(*counts)
        .withColumns(shares)
    )


def cohort_distribution(cases: DataFrame, cohort_col: str, attribute: str) -> DataFrame:
    """Return the `share` of each attribute value within each cohort, such as admissions by crowding level."""
    distribution = attribute_distribution(
        cases.where(col(cohort_col).isNotNull()), attribute, [cohort_col]
    )
    return distribution.withColumnRenamed("case_share", "share")


def activity_profile(log: EventLog) -> DataFrame:
    """Return each activity's event count, the number of cases with and without it, and how often it repeats per case."""
    per_case = log.events.groupBy(*log.case, "activity").count()
    # The grouping set without an activity aggregates whole cases, which provides the log-wide totals.
    with_totals = per_case.groupingSets(
        [[*log.case, "activity"], log.case], *log.case, "activity"
    ).agg(F.sum("count").alias("n"))
    profile = summarize_histogram(
        histogram(with_totals, "n", ["activity"]),
        ["activity"],
        {"median_per_case": 0.5},
        F.sum(col("value") * col("weight")).alias("n_events"),
        non_null_count().alias("n_cases"),
        weighted_count_if(col("value") > 1).alias("repeat_cases"),
        F.max("value").alias("max_per_case"),
    )
    global_window = Window.partitionBy()
    return profile.select(
        "activity",
        "n_events",
        (col("n_events") / F.max("n_events").over(global_window)).alias("event_share"),
        "n_cases",
        (F.max("n_cases").over(global_window) - col("n_cases")).alias("cases_without"),
        "repeat_cases",
        "max_per_case",
        "median_per_case",
    ).where("activity IS NOT NULL")
