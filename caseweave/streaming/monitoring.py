"""Streaming patient monitoring metrics: dispensation follow-ups and vital-sign sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from caseweave.functions.numbers import integer_divide
from caseweave.functions.times import (
    SECONDS_PER_UNIT,
    to_seconds_since_origin,
    add_seconds,
)
from caseweave.operators.log_build import filter_timed_chart_rows
from caseweave.operators.ordering import Ordering, earlier_max, running_sum
from caseweave.operators.reports import union_all
from caseweave.operators.skew import lookup_join
from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.streaming.feeds import for_each_batch, read_feed, upsert_into_table

FOLLOWUP_WINDOW_S = SECONDS_PER_UNIT["hour"]
SESSION_GAP_S = 30 * SECONDS_PER_UNIT["minute"]
SESSION_SCHEMA = "stay_id long, first_at timestamp_ntz, last_at timestamp_ntz, n_checks long, max_heartrate double"


def _time_bucket(seconds: int) -> Column:
    return integer_divide(to_seconds_since_origin(col("ts")), seconds)


def _build_followup_struct(dispensed_at: Column) -> Column:
    checks = F.filter(
        "checks",
        lambda check_ts: (check_ts > dispensed_at)
        & (check_ts <= add_seconds(dispensed_at, FOLLOWUP_WINDOW_S)),
    )
    return struct(
        dispensed_at.alias("dispensed_at"),
        size(checks).cast("long").alias("n_checks"),
        array_min(checks).alias("first_check_at"),
    )


def stream_dispensation_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the count and earliest time of vital-sign checks in the hour after each dispensation.

    Both feeds are unioned and aggregated by stay and clock hour, with each check also assigned to the previous hour.
    State per key is bounded by the distinct seconds in two hours, even for a stay that never closes. Unlike a
    stream-stream outer join, this emits an unmatched dispensation immediately and updates it when a check arrives.
    """
    output_dir = resolve_output_dir(spark, output_dir, "dispensation-followup")
    doses_df, checks_df = (
        filter_timed_chart_rows(read_feed(spark, data_dir, name, files_per_batch))
        for name in ("pyxis", "vitalsign")
    )
    hour_bucket = _time_bucket(FOLLOWUP_WINDOW_S)
    combined_df = doses_df.select(
        "stay_id", hour_bucket.alias("slot"), col("ts").alias("dose")
    ).unionByName(
        checks_df.select(
            "stay_id",
            explode(array(hour_bucket - 1, hour_bucket)).alias("slot"),
            col("ts").alias("check"),
        ),
        allowMissingColumns=True,
    )
    hourly_df = combined_df.groupBy("stay_id", "slot").agg(
        collect_set("dose").alias("doses"), collect_set("check").alias("checks")
    )
    followups_df = hourly_df.select(
        "stay_id", inline(transform("doses", _build_followup_struct))
    )
    return upsert_into_table(
        followups_df, output_dir, "followups", ["stay_id", "dispensed_at"]
    )


def _explode_session_days(margin_s: int) -> Column:
    """Explode a session into one row per day it overlaps, after padding both ends by `margin_s` seconds."""
    bounds = (
        to_seconds_since_origin(col("first_at")) - margin_s,
        to_seconds_since_origin(col("last_at")) + margin_s,
    )
    return explode(
        sequence(
            *[integer_divide(bound, 24 * SECONDS_PER_UNIT["hour"]) for bound in bounds]
        )
    ).alias("day")


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each stay's sessions that overlap or fall within the session gap. Skewed stays are split across tasks."""
    ordering = Ordering(sessions_df, ["stay_id"], ["first_at", "is_stored"])
    with_prior_end_df = ordering.scan(
        sessions_df, reach=earlier_max(add_seconds(col("last_at"), SESSION_GAP_S))
    )
    sessionized_df = ordering.scan(
        with_prior_end_df, session=running_sum(expr("IF(first_at <= reach, 0, 1)"))
    )
    return sessionized_df.groupBy("stay_id", "session").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_checks").alias("n_checks"),
        F.max("max_heartrate").alias("max_heartrate"),
    )


def stream_monitoring_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each stay's vital-sign checks with a maximum gap of 30 minutes, including open sessions.

    Checks in the same 30-minute bucket always share a session, so each batch is pre-aggregated before the shuffle.
    The buckets are merged with the stay's stored sessions on the same days, so a late check can bridge two sessions.
    """
    output_dir = resolve_output_dir(spark, output_dir, "monitoring-sessions")
    sessions_table = KeyedTable(
        spark, f"{output_dir}/sessions", SESSION_SCHEMA, ["stay_id", "first_at"]
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        half_hourly_df = batch_df.groupBy(
            "stay_id", _time_bucket(SESSION_GAP_S).alias("slot")
        ).agg(
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            count("*").alias("n_checks"),
            F.max("heartrate").alias("max_heartrate"),
        )
        new_df = materialize(half_hourly_df.drop("slot"))
        affected_days_df = materialize(
            new_df.select("stay_id", _explode_session_days(SESSION_GAP_S)).distinct()
        )
        stored_df = sessions_table.read(before=batch_id).select(
            "*", _explode_session_days(0)
        )
        candidates_df = (
            lookup_join(
                stored_df, affected_days_df, affected_days_df.columns, "left_semi"
            )
            .drop("day")
            .distinct()
        )
        sessions_df = materialize(
            union_all([candidates_df.withColumn("is_stored", lit(True)), new_df])
        )
        sessions_table.replace(
            _merge_sessions(sessions_df),
            batch_id,
            keys=sessions_df.where("is_stored").select(*sessions_table.keys),
        )

    checks_df = filter_timed_chart_rows(
        read_feed(spark, data_dir, "vitalsign", files_per_batch)
    )
    for_each_batch(
        checks_df.select("stay_id", "ts", "heartrate"),
        output_dir,
        "sessions",
        update_sessions,
    )
    return sessions_table.read()
