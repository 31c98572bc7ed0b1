"""Aggregate events into case-level attributes and join those attributes back onto the events.

Every attribute is an aggregate with a fixed-size buffer, so a skewed case is partially aggregated in each scan task
and its size does not affect the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from caseweave.functions.times import elapsed_time
from caseweave.operators.event_log import EventLog, filter_activities
from caseweave.operators.skew import aggregate_by_key


def _tie_break_key(log: EventLog) -> Column:
    return col(log.tie_break[0]) if len(log.tie_break) == 1 else struct(*log.tie_break)


def first_non_null(log: EventLog, attribute: str) -> Column:
    """Return an aggregate for the first non-null value recorded for the case."""
    return min_by(attribute, when(col(attribute).isNotNull(), _tie_break_key(log)))


def value_at_first_event(
    log: EventLog, activity: str, attribute: Column | str
) -> Column:
    """Return an aggregate for the value, even if null, on the case's first recorded event of an activity."""
    return min_by(attribute, when(col("activity") == activity, _tie_break_key(log)))


def earliest_activity_time(activity: str) -> Column:
    """Return an aggregate for the earliest timestamp of an activity."""
    return F.min(when(col("activity") == activity, col("ts")))


def latest_activity_time(activity: str) -> Column:
    """Return an aggregate for the latest timestamp of an activity."""
    return F.max(when(col("activity") == activity, col("ts")))


def aggregate_cases(log: EventLog, **aggregates: Column) -> DataFrame:
    """Group the events by case and compute the named aggregates."""
    return log.events.groupBy(*log.case).agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
    )


def first_case_attribute(log: EventLog, attribute: str) -> DataFrame:
    """Return each case's first non-null value of an attribute as `<attribute>_case`, omitting cases with none."""
    non_null_log = log.where(col(attribute).isNotNull())
    return aggregate_cases(
        non_null_log, **{f"{attribute}_case": first_non_null(log, attribute)}
    )


def activity_case_attribute(log: EventLog, activity: str, attribute: str) -> DataFrame:
    """For each case with the activity, return the attribute on its first such event as `<attribute>_case`."""
    # The struct forces a sort-based aggregation, which avoids hash tables. A join by case needs that sort anyway.
    first_value = value_at_first_event(
        log, activity, struct(col(attribute).alias("value"))
    )["value"].alias(f"{attribute}_case")
    return aggregate_by_key(
        filter_activities(log, [activity]).events,
        log.case,
        log.ordering.heavy,
        first_value,
    )


def case_intervals(log: EventLog, start_activity: str, end_activity: str) -> DataFrame:
    """Return the earliest start (`arrival`) and latest end (`departure`) of each case that has either activity."""
    return aggregate_cases(
        filter_activities(log, [start_activity, end_activity]),
        arrival=earliest_activity_time(start_activity),
        departure=latest_activity_time(end_activity),
    )


def add_length_of_stay(intervals: DataFrame) -> DataFrame:
    """Add `los_min`, the fractional minutes from arrival to departure."""
    return intervals.withColumn(
        "los_min", elapsed_time(col("arrival"), col("departure"), "minute")
    )


def attach_case_attributes(log: EventLog, cases: DataFrame) -> EventLog:
    """Left join a case table onto the events. Its columns are null for unmatched cases."""
    return log.join_cases(cases, "left")


def select_cases(log: EventLog, cases: DataFrame) -> EventLog:
    """Filter the log to the events of the given cases."""
    return log.join_cases(cases.select(*log.case), "left_semi")


def filter_cohort(
    log: EventLog, cases: DataFrame, attribute: str, values: Sequence
) -> EventLog:
    """Keep all events of the cases whose attribute is in `values`, and attach their case attributes."""
    return log.join_cases(cases.where(col(attribute).isin(list(values))))


def drop_before_start(log: EventLog, start_activity: str) -> EventLog:
    """Drop events before their case's earliest `start_activity`. An event is kept if either timestamp is null."""
    start_times = aggregate_cases(
        filter_activities(log, [start_activity]),
        _start=earliest_activity_time(start_activity),
    )
    events = attach_case_attributes(log, start_times).events
    return log.with_events(
        events.where(coalesce(col("ts") >= col("_start"), lit(True))).drop("_start")
    )
