"""Wait times, cycle times and as-of joins within a case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from caseweave.functions.times import elapsed_time
from caseweave.operators.event_log import EventLog, filter_activities
from caseweave.operators.ordering import Ordering, last_known, next_known, previous
from caseweave.sources.storage import materialize


def first_event_wait_times(
    log: EventLog, start_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `wait_min` per case and activity, from the case's `start_col` time to the first event at or after it."""
    later_events = log.events.where(col("ts") >= col(start_col))
    return later_events.groupBy(*log.case, *by, "activity").agg(
        elapsed_time(F.min(start_col), F.min("ts"), "minute").alias("wait_min")
    )


def action_check_cycles(
    log: EventLog, action: str, check: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per action-check cycle with its duration `cycle_s`.

    Considering only a case's timestamped `action` and `check` events, a cycle lasts from the start of one run of
    consecutive `action` events to the start of the next.
    """
    filtered_log = filter_activities(log, [action, check]).where(col("ts").isNotNull())
    events = filtered_log.scan(_before=previous(col("activity")))
    run_starts = log.with_events(
        events.where((col("activity") == action) & ~col("_before").eqNullSafe(action))
    )
    cycles = run_starts.scan(_last_start=previous(col("ts"))).where(
        "_last_start IS NOT NULL"
    )
    return cycles.select(
        *log.case, *by, elapsed_time(col("_last_start"), col("ts")).alias("cycle_s")
    )


def asof_join_readings(
    events: DataFrame, readings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join backward and forward on `keys` and `ts`. `readings` must have at most one row per key and timestamp.

    Adds two structs to each event: `before`, the latest reading at or before it, and `after`, the earliest reading
    strictly after it. Both sides are unioned and scanned in order, which avoids a pairwise range join.
    """
    reading_struct = struct(*[name for name in readings.columns if name not in keys])
    timeline = events.withColumn("_is_moment", lit(True)).unionByName(
        readings.select(
            *keys,
            "ts",
            lit(False).alias("_is_moment"),
            reading_struct.alias("_reading")
        ),
        allowMissingColumns=True,
    )
    timeline = materialize(timeline)
    filled = Ordering(timeline, keys, ["ts", "_is_moment"]).scan(
        timeline, before=last_known(col("_reading")), after=next_known(col("_reading"))
    )
    return filled.where("_is_moment").drop("_is_moment", "_reading")
