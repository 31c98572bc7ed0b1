"""Patient-level jobs: return visits, care episodes, and vital signs before and after medication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from caseweave.activities import DISCHARGE, ENTER
from caseweave.operators.cases import (
    aggregate_cases,
    earliest_activity_time,
    latest_activity_time,
)
from caseweave.operators.log_build import filter_timed_chart_rows
from caseweave.operators.timing import asof_join_readings
from caseweave.operators.visits import link_episodes, visit_history
from caseweave.plans.inputs import read_stay_log
from caseweave.sources.storage import materialize
from caseweave.sources.tables import read_table


def _read_visits(spark: SparkSession, data_dir: str, *ids: str) -> DataFrame:
    """Return each stay's arrival, departure and `ids` columns, taking the minimum if its events have conflicting IDs."""
    id_aggs = {name: F.min(name) for name in ids}
    return materialize(
        aggregate_cases(
            read_stay_log(spark, data_dir),
            **id_aggs,
            arrival=earliest_activity_time(ENTER),
            departure=latest_activity_time(DISCHARGE)
        )
    )


def return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's visit history for each stay, and flag return visits within 72 hours."""
    return visit_history(_read_visits(spark, data_dir, "subject_id")).selectExpr(
        "stay_id",
        "subject_id",
        "visit_no",
        "hours_since",
        "is_return",
        "n_recent AS prior_30d",
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays into care episodes, linked by a return visit within 72 hours or a shared hospital admission."""
    return link_episodes(_read_visits(spark, data_dir, "subject_id", "hadm_id"))


def vitals_around_dispensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each dispensation to the heart rate from the nearest vital-sign checks before and after it."""
    dispensations = (
        filter_timed_chart_rows(read_table(spark, data_dir, "pyxis"))
        .groupBy("stay_id", "ts")
        .agg(count("*").alias("n_rows"))
    )
    vitals = (
        filter_timed_chart_rows(read_table(spark, data_dir, "vitalsign"))
        .groupBy("stay_id", "ts")
        .agg(F.max("heartrate").alias("heartrate"))
    )
    return asof_join_readings(dispensations, vitals, ["stay_id"]).selectExpr(
        "stay_id",
        "ts AS dispensed_at",
        "n_rows",
        "before.ts AS before_at",
        "before.heartrate AS heartrate_before",
        "after.ts AS after_at",
        "after.heartrate AS heartrate_after",
    )
