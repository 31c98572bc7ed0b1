"""The event log abstraction: a DataFrame with designated case, activity and timestamp columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    sort_array,
    when,
)
from pyspark.sql.types import NumericType, StringType

from caseweave.functions.numbers import format_number
from caseweave.functions.times import parse_timestamp
from caseweave.operators.ordering import (
    SegmentedWindowFunction,
    Ordering,
    position,
    running_sum,
)
from caseweave.operators.skew import (
    fits_broadcast,
    skewed_keys_from_counts,
    required_partition_count,
    salted_join,
)
from caseweave.sources.schemas import require_columns
from caseweave.sources.storage import materialize


@dataclass(frozen=True)
class EventLog:
    """Events with an `activity`, a timestamp `ts` and any other columns.

    A case's trace is its events ordered by `ts`, nulls last, and then by `tie_break`. `pieces` holds the
    log's `trace_pieces` once they are stored, so that several operators can reuse them.
    """

    events: DataFrame
    case: list[str]
    tie_break: list[str]
    ordering: Ordering
    pieces: DataFrame | None = None

    def with_events(self, events: DataFrame) -> "EventLog":
        """Return a copy with the same column mapping over filtered or enriched events."""
        return replace(self, events=events, pieces=None)

    def with_pieces(self, pieces: DataFrame) -> "EventLog":
        """Return a copy with the stored `trace_pieces` attached."""
        return replace(self, pieces=pieces)

    def sized_for(self, n_rows: float) -> "EventLog":
        """Return a copy that uses enough partitions for an operation that expands the events to `n_rows` rows."""
        skewed_keys = replace(self.ordering.heavy, n_rows=n_rows)
        return replace(
            self,
            ordering=Ordering(self.events, self.case, self.ordering.order, skewed_keys),
        )

    def where(self, condition: Column) -> "EventLog":
        """Filter the events by a condition."""
        return self.with_events(self.events.where(condition))

    def scan(
        self, within: Sequence[str] = (), **window_functions: SegmentedWindowFunction
    ) -> DataFrame:
        """Return the events with the named window functions evaluated over each trace."""
        return self.ordering.scan(self.events, within, **window_functions)

    def per_case(self, transform: Callable[["EventLog"], DataFrame]) -> DataFrame:
        """Apply a transform that handles each case independently. In a large log, skewed cases run separately.

        Events that were scanned in segments must be shuffled again to be grouped by case, and that shuffle has a fixed
        partition count. At the cost of one extra read of the events, only the few skewed cases go through it.
        """
        skewed_keys = self.ordering.heavy
        if (
            not skewed_keys
            or required_partition_count(self.events.sparkSession, skewed_keys.n_rows)
            is None
        ):
            return transform(self)
        unsegmented = Ordering(
            self.events,
            self.case,
            self.ordering.order,
            replace(skewed_keys, rows_by_hash={}),
        )
        non_skewed_log = replace(
            self.where(~skewed_keys.holds_row()), ordering=unsegmented
        )
        return transform(non_skewed_log).unionByName(
            transform(self.where(skewed_keys.holds_row()))
        )

    def join_cases(self, cases: DataFrame, how: str = "inner") -> "EventLog":
        """Join a table with few rows per case to the events, salting skewed cases to spread them across tasks."""
        events = self._without_attributes_of(cases)
        return self.with_events(
            salted_join(
                events, cases, self.case, how, self.ordering.heavy, self.tie_break
            )
        )

    def look_up_cases(self, cases: DataFrame) -> "EventLog":
        """Inner join a stored or materialized case table, broadcasting it if small to avoid shuffling the events."""
        if fits_broadcast(cases):
            return self.with_events(
                self._without_attributes_of(cases).join(broadcast(cases), self.case)
            )
        return self.join_cases(cases)

    def _without_attributes_of(self, cases: DataFrame) -> DataFrame:
        """Drop the non-key columns of `cases` from the events, so that a join replaces existing case attributes."""
        return self.events.drop(
            *[name for name in cases.columns if name not in self.case]
        )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def parse_time_column(df: DataFrame, name: str) -> Column:
    """Convert a column to a timestamp without time zone. Strings are parsed, and unparseable values become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(name)
    return col(name).cast("timestamp_ntz")


def as_event_log(
    df: DataFrame,
    case: str | Sequence[str],
    activity: str,
    ts: str,
    order_by: str | Sequence[str] = (),
) -> EventLog:
    """Create an event log from the given columns, dropping rows with a null case key or activity.

    `order_by` breaks timestamp ties and defines which row of a case is its first. It defaults to the activity label.
    """
    case, tie_break = _as_column_list(case), _as_column_list(order_by)
    require_columns(df, [*case, activity, ts, *tie_break], "The event log")
    events = df.withColumns(
        {"activity": col(activity).cast("string"), "ts": parse_time_column(df, ts)}
    )
    events = events.where(" AND ".join(f"`{name}` IS NOT NULL" for name in case))
    tie_break = tie_break or ["activity"]
    return EventLog(
        events.where("activity IS NOT NULL"),
        case,
        tie_break,
        Ordering(events, case, ["ts", *tie_break]),
    )


def filter_activities(log: EventLog, labels: Sequence[str]) -> EventLog:
    """Keep the events whose activity is in `labels`."""
    return log.where(col("activity").isin(list(labels)))


def sort_log(log: EventLog, by: str = "case") -> DataFrame:
    """Sort the events for output, either by 'case' and then trace order, or by 'time' alone."""
    leading_keys = {"case": log.case, "time": []}[by]
    return log.events.orderBy(
        *map(asc_nulls_last, [*leading_keys, *log.ordering.order])
    )


def add_event_positions(log: EventLog) -> DataFrame:
    """Add 1-based row numbers: within each case, across the log in case order, and across the log in time order."""
    case_sizes = materialize(log.events.groupBy(*log.case).count())
    cumulative_sizes = Ordering(case_sizes, [], log.case).scan(
        case_sizes, _end=running_sum(col("count"))
    )
    offsets = cumulative_sizes.select(
        *log.case, (col("_end") - col("count")).alias("_offset")
    )
    by_case, by_time = (
        Ordering(
            log.events,
            keys,
            log.ordering.order,
            skewed_keys_from_counts(case_sizes, keys),
        )
        for keys in (log.case, [])
    )
    events = by_case.scan(
        by_time.scan(log.events, time_position=position()), case_position=position()
    )
    numbered = (
        EventLog(events, log.case, log.tie_break, by_case).join_cases(offsets).events
    )
    return numbered.withColumn(
        "log_position", col("_offset") + col("case_position")
    ).drop("_offset")


def preview(log: EventLog, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows of the log in the order they were recorded."""
    return log.events.orderBy(*log.tie_break).limit(n).select(*columns)


def cast_attributes_to_string(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format all numeric columns except those in `keep` as strings, for tools that accept only string attributes."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {name: format_number(col(name)) for name in numeric_columns if name not in keep}
    )


def collapse_simultaneous(
    log: EventLog, event_id: str, collect_column: str
) -> DataFrame:
    """Merge rows with the same case, activity and timestamp into one event. Rows with a null timestamp stay separate.

    The merged event has the minimum `event_id`, the row count `n_rows` and the sorted distinct values of
    `collect_column`. The size of that array is bounded by the column's cardinality.
    """
    null_ts_key = when(col("ts").isNull(), col(event_id)).alias("_untimed_row")
    return (
        log.events.groupBy(*log.case, "activity", "ts", null_ts_key)
        .agg(
            F.min(event_id).alias(event_id),
            count("*").alias("n_rows"),
            sort_array(collect_set(collect_column)).alias(collect_column),
        )
        .drop("_untimed_row")
    )
