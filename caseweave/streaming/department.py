"""Streaming views of the department: hourly activity, per-stay state and patient census."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from caseweave.activities import DISCHARGE, ENTER, TRIAGE
from caseweave.functions.cohorts import NORMAL_STAY_MINUTES
from caseweave.functions.times import SECONDS_PER_UNIT, elapsed_time, floor_timestamp
from caseweave.operators.cases import (
    case_intervals,
    aggregate_cases,
    earliest_activity_time,
    latest_activity_time,
    value_at_first_event,
)
from caseweave.operators.reports import union_all
from caseweave.operators.stays import as_stay_log
from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.streaming.feeds import for_each_batch, read_feed, upsert_into_table

CENSUS_PERIOD_S = 15 * SECONDS_PER_UNIT["minute"]
CENSUS_SCHEMA = (
    "period_start timestamp_ntz, n_arrivals long, n_departures long, census long"
)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact counts of events and distinct stays per clock hour and activity."""
    output_dir = resolve_output_dir(spark, output_dir, "hourly-activity")
    events_df = as_stay_log(
        read_feed(spark, data_dir, "eventlog", files_per_batch)
    ).events.where("ts IS NOT NULL")
    hourly_df = events_df.select(
        floor_timestamp(col("ts"), SECONDS_PER_UNIT["hour"]).alias("hour_start"),
        "activity",
        "stay_id",
    )
    # Streaming aggregations don't support distinct counts, so union in a flagged, deduplicated copy and count that.
    deduplicated_df = hourly_df.dropDuplicates().withColumn("is_new_case", lit(True))
    flagged_df = hourly_df.withColumn("is_new_case", lit(False)).union(deduplicated_df)
    counts_df = flagged_df.groupBy("hour_start", "activity").agg(
        expr("count_if(NOT is_new_case) AS n_events"),
        expr("count_if(is_new_case) AS n_cases"),
    )
    return upsert_into_table(
        counts_df, output_dir, "hourly_activity", ["hour_start", "activity"]
    )


def stream_case_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each stay's times, acuity, latest activity and `status`: 'open', 'overdue', 'discharged' or 'unknown'.

    The state is a fixed-size aggregate that doesn't depend on the order in which events arrive.
    """
    output_dir = resolve_output_dir(spark, output_dir, "case-state")
    log = as_stay_log(read_feed(spark, data_dir, "eventlog", files_per_batch))
    stays_df = aggregate_cases(
        log,
        n_events=count("*"),
        arrival=earliest_activity_time(ENTER),
        departure=latest_activity_time(DISCHARGE),
        acuity_case=value_at_first_event(log, TRIAGE, "acuity"),
        last_time=F.max("ts"),
        last_activity=max_by(
            "activity", when(col("ts").isNotNull(), struct("ts", "event_id"))
        ),
    )
    status = (
        when(col("departure").isNotNull(), "discharged")
        .when(col("arrival").isNull(), "unknown")
        .when(
            elapsed_time(col("arrival"), col("last_time"), "minute")
            > NORMAL_STAY_MINUTES,
            "overdue",
        )
        .otherwise("open")
    )
    return upsert_into_table(
        stays_df.withColumn("status", status), output_dir, "case_state", ["stay_id"]
    )


def _signed_census_deltas(intervals_df: DataFrame, sign: int) -> DataFrame:
    unpivot_expr = f"stack(2, arrival, {sign}L, 0L, departure, 0L, {sign}L) AS (ts, n_arrivals, n_departures)"
    period_start = floor_timestamp(col("ts"), CENSUS_PERIOD_S).alias("period_start")
    return (
        intervals_df.where("arrival <= departure")
        .selectExpr(unpivot_expr)
        .select(period_start, "n_arrivals", "n_departures")
    )


def stream_census(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain arrivals, departures and patient census per 15-minute period, counting only completed stays.

    When a late event changes a stay's times, its old interval is retracted from the series and the new one is added.
    """
    output_dir = resolve_output_dir(spark, output_dir, "census")
    intervals_stream = case_intervals(
        as_stay_log(read_feed(spark, data_dir, "eventlog", files_per_batch)),
        ENTER,
        DISCHARGE,
    )
    intervals_table = KeyedTable(
        spark, f"{output_dir}/intervals", intervals_stream.schema, ["stay_id"]
    )
    census_table = KeyedTable(
        spark, f"{output_dir}/census", CENSUS_SCHEMA, ["period_start"]
    )

    def update_census(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        outdated_df = intervals_table.read(before=batch_id).join(
            batch_df, "stay_id", "left_semi"
        )
        combined_df = union_all(
            [
                census_table.read(before=batch_id),
                _signed_census_deltas(batch_df, 1),
                _signed_census_deltas(outdated_df, -1),
            ]
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n_arrivals", "n_departures")]
        periods_df = combined_df.groupBy("period_start").agg(*sum_exprs)
        # The series has about 35,000 rows per year regardless of event volume, so an unpartitioned window is safe.
        census = F.sum(expr("n_arrivals - n_departures")).over(
            Window.orderBy("period_start")
        )
        census_table.write_snapshot(
            periods_df.where("n_arrivals + n_departures > 0").withColumn(
                "census", census
            ),
            batch_id,
        )
        intervals_table.replace(batch_df, batch_id)

    for_each_batch(intervals_stream, output_dir, "census", update_census)
    return census_table.read()
