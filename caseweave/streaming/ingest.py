"""Streaming ingestion into append-only event logs."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from caseweave.activities import CHART_ACTIVITIES
from caseweave.concurrency import run_concurrently
from caseweave.functions.times import parse_timestamp
from caseweave.operators.log_build import (
    chart_events,
    find_skewed_stays,
    union_labelled_charts,
    build_registration_lookup,
)
from caseweave.sources.storage import (
    exists,
    materialize,
    resolve_output_dir,
    read_text,
    write_text,
)
from caseweave.sources.tables import read_table, get_table_path
from caseweave.streaming.feeds import append_to_table, read_feed


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming events to a date-partitioned log, quarantining those with a missing or unparseable timestamp.

    Returns every event ingested so far with its `status`: 'stored', 'no_time' or 'bad_time'.
    """
    output_dir = resolve_output_dir(spark, output_dir, "log-ingest")
    events_df = read_feed(spark, data_dir, "eventlog", files_per_batch)
    parsed_ts = parse_timestamp("timestamps")
    valid_df = events_df.withColumn("timestamps", parsed_ts).where(
        "timestamps IS NOT NULL"
    )
    valid_df = valid_df.withColumn("event_date", col("timestamps").cast("date")).hint(
        "rebalance", "event_date"
    )
    invalid_df = events_df.where(parsed_ts.isNull()).withColumn(
        "reason", expr("IF(timestamps IS NULL, 'no_time', 'bad_time')")
    )
    tables = run_concurrently(
        {
            "log": partial(
                append_to_table, valid_df, output_dir, "event_log", ["event_date"]
            ),
            "quarantine": partial(
                append_to_table, invalid_df, output_dir, "quarantine"
            ),
        }
    )
    id_columns = ["event_id", "stay_id", "activity"]
    accepted_df = tables["log"].selectExpr(
        *id_columns, "timestamps", "event_date", "'stored' AS status"
    )
    return accepted_df.unionByName(
        tables["quarantine"].selectExpr(*id_columns, "reason AS status"),
        allowMissingColumns=True,
    )


def stream_chart_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Convert the three chart feeds into events for valid stays, using the same rules as the batch build.

    All attributes are written, but only `heartrate` and `name` are returned. Stays are read once per run.
    """
    output_dir = resolve_output_dir(spark, output_dir, "chart-events")
    valid_stays_df = materialize(
        build_registration_lookup(read_table(spark, data_dir, "edstays")).where(
            "is_valid"
        )
    )
    started_at = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%S}"
    last_start_path = f"{output_dir}/_last_start"
    # Skew detection scans only the files modified since the last successful run started.
    read_options = (
        {"modifiedAfter": read_text(spark, last_start_path), "timeZone": "UTC"}
        if exists(spark, last_start_path)
        else {}
    )
    new_chart_dfs = {
        name: spark.read.options(**read_options)
        .schema("stay_id long")
        .parquet(get_table_path(data_dir, name))
        for name in CHART_ACTIVITIES
    }
    skewed_stays = find_skewed_stays(new_chart_dfs)
    feeds = {
        name: read_feed(spark, data_dir, name, files_per_batch)
        for name in CHART_ACTIVITIES
    }
    events_df = append_to_table(
        chart_events(union_labelled_charts(feeds), valid_stays_df, skewed_stays),
        output_dir,
        "chart_events",
    )
    write_text(spark, last_start_path, started_at)
    return events_df.select(
        "stay_id", "subject_id", "timestamps", "activity", "heartrate", "name"
    )
