"""Process maps: directly-follows graphs with edge frequencies and transition times.

`by` lists case attributes that are present as event columns. An edge's `kind` is 'step', 'start' or 'end'.
Start edges have '' as their `src`, and end edges have '' as their `dst`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from caseweave.functions.numbers import share_of_total, total
from caseweave.functions.times import SECONDS_PER_UNIT, elapsed_time, floor_timestamp
from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import following, group_min, previous, running_sum
from caseweave.operators.percentiles import (
    histogram,
    non_null_count,
    non_null_mean,
    summarize_histogram,
)
from caseweave.operators.reports import merge_reports
from caseweave.operators.traces import IS_SINGLE_CHUNK

EDGE_COLUMNS = ["kind", "src", "dst"]
IS_STEP = "kind = 'step'"


def _case_columns(log: EventLog, by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*log.case, *by]))


def steps(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Return `src`, `dst` and `gap_s` per pair of consecutive events in a case. The gap is null if either `ts` is."""
    return log.per_case(lambda sublog: _step_transitions(sublog, by))


def _step_transitions(log: EventLog, by: Sequence[str]) -> DataFrame:
    events = log.scan(_src=previous(col("activity")), _since=previous(col("ts")))
    return events.where("_src IS NOT NULL").select(
        *_case_columns(log, by),
        col("_src").alias("src"),
        col("activity").alias("dst"),
        elapsed_time(col("_since"), col("ts")).alias("gap_s"),
    )


def _with_adjacent_activities(log: EventLog, by: Sequence[str]) -> DataFrame:
    """Return each `activity` with its predecessor `_src` and successor `_next`. Stored traces avoid an event shuffle."""
    if log.pieces is None or not set(by) <= set(log.case):
        return log.scan(
            _src=previous(col("activity")), _next=following(col("activity"))
        )
    chunks = log.pieces.where(IS_SINGLE_CHUNK).selectExpr(
        "*", "string(NULL) AS _before", "string(NULL) AS _after"
    )
    if log.ordering.heavy:
        # Window over only the first and last activity of each chunk, so no task receives an entire long trace.
        long_trace_chunks = log.pieces.where(f"NOT ({IS_SINGLE_CHUNK})")
        chunk_window = Window.partitionBy(*log.case).orderBy("piece")
        prev_activity = (
            lag(element_at("activities", -1)).over(chunk_window).alias("_before")
        )
        next_activity = (
            lead(element_at("activities", 1)).over(chunk_window).alias("_after")
        )
        chunks = chunks.unionByName(
            long_trace_chunks.join(
                long_trace_chunks.select(
                    *log.case, "piece", prev_activity, next_activity
                ),
                [*log.case, "piece"],
            )
        )
    predecessors = expr(
        "slice(array_prepend(activities, _before), 1, size(activities))"
    ).alias("_src")
    successors = expr(
        "slice(array_append(activities, _after), 2, size(activities))"
    ).alias("_next")
    shifted_df = chunks.select(
        *by, predecessors, col("activities").alias("activity"), successors
    )
    return shifted_df.select(*by, inline(arrays_zip("_src", "activity", "_next")))


def edge_counts(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Count each edge's occurrences (`n`) and those immediately followed by a return to `src` (`n_returns`)."""
    incoming_edges = (
        _with_adjacent_activities(log, by)
        .groupBy(*by, "_src", "activity")
        .agg(
            count("*").alias("n"),
            expr("count_if(_next = _src) AS n_returns"),
            expr("count_if(_next IS NULL) AS n_ends"),
        )
    )
    unpivot_sql = """stack(2,
        IF(_src IS NULL, 'start', 'step'), coalesce(_src, ''), activity, n, n_returns,
        'end', activity, '', n_ends, 0L
    ) AS (kind, src, dst, n, n_returns)"""
    edges = incoming_edges.select(*by, expr(unpivot_sql)).where("n > 0")
    return edges.groupBy(*by, *EDGE_COLUMNS).agg(
        F.sum("n").alias("n"), F.sum("n_returns").alias("n_returns")
    )


def case_edges(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Return each case's distinct edges, including start and end, with their count `n` and earliest timestamp `ts`.

    `case_start` is the earliest timestamp in the case.
    """
    return log.per_case(lambda sublog: _case_edges(sublog, by))


def _case_edges(log: EventLog, by: Sequence[str]) -> DataFrame:
    activity = col("activity")
    events = log.scan(
        _src=previous(activity), _next=following(activity), _start=group_min(col("ts"))
    )
    incoming_edge_sql = "struct(IF(_src IS NULL, 'start', 'step') AS kind, coalesce(_src, '') AS src, activity AS dst)"
    end_edge_sql = "struct('end' AS kind, activity AS src, '' AS dst)"
    case_cols = _case_columns(log, by)
    edges = events.select(
        *case_cols,
        "ts",
        "_start",
        expr(
            f"inline(IF(_next IS NULL, array({incoming_edge_sql}, {end_edge_sql}), array({incoming_edge_sql})))"
        ),
    )
    return edges.groupBy(*case_cols, *EDGE_COLUMNS).agg(
        count("*").alias("n"),
        F.min("ts").alias("ts"),
        F.min("_start").alias("case_start"),
    )


def directly_follows(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Count each edge's occurrences (`n`) and distinct cases (`n_cases`)."""
    return (
        case_edges(log, by)
        .groupBy(*by, *EDGE_COLUMNS)
        .agg(F.sum("n").alias("n"), count("*").alias("n_cases"))
    )


def transition_times(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, min, max, mean and exact median of the gaps for each step edge with a non-null gap."""
    edge_keys = [*by, "src", "dst"]
    return summarize_histogram(
        histogram(steps(log, by), "gap_s", edge_keys),
        edge_keys,
        {"median_gap_s": 0.5},
        non_null_count().alias("n_gaps"),
        F.min("value").alias("min_gap_s"),
        F.max("value").alias("max_gap_s"),
        non_null_mean().alias("mean_gap_s"),
    ).where("n_gaps > 0")


def transition_quantiles(
    log: EventLog, quantiles: dict[str, float], accuracy: int = 2_000
) -> DataFrame:
    """Approximate gap quantiles per step edge using mergeable sketches. Rank error is at most `n_gaps / accuracy`."""
    estimates = percentile_approx("gap_s", list(quantiles.values()), accuracy)
    edges = (
        steps(log)
        .groupBy("src", "dst")
        .agg(count("gap_s").alias("n_gaps"), estimates.alias("_estimates"))
    )
    quantile_cols = {
        name: col("_estimates")[index] for index, name in enumerate(quantiles)
    }
    return edges.where("n_gaps > 0").withColumns(quantile_cols).drop("_estimates")


def performance_map(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Combine `directly_follows` with the `transition_times` columns, which are null for edges without gaps."""
    gap_stats = transition_times(log, by).withColumn("kind", lit("step"))
    return merge_reports([directly_follows(log, by), gap_stats], [*by, *EDGE_COLUMNS])


def _with_cohort_size(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `cohort_size` by counting start edges, since every case has exactly one."""
    start_count = when(col("kind") == "start", col("n"))
    return edges.withColumn(
        "cohort_size", F.sum(start_count).over(Window.partitionBy(*by))
    )


def self_loop_rate(
    log: EventLog, by: Sequence[str] = (), activity: str | None = None
) -> DataFrame:
    """Compute case- and event-level self-loop rates per cohort and activity, optionally for a single activity."""
    incoming_edges = _with_cohort_size(directly_follows(log, by), by).where(
        "kind != 'end'"
    )
    if activity is not None:
        incoming_edges = incoming_edges.where(col("dst") == activity)
    is_loop = expr(f"{IS_STEP} AND src = dst")
    counts = incoming_edges.groupBy(*by, col("dst").alias("activity")).agg(
        F.max("cohort_size").alias("n_cases"),
        total(when(is_loop, col("n_cases"))).alias("loop_cases"),
        F.sum("n").alias("n_events"),
        total(when(is_loop, col("n"))).alias("n_loops"),
    )
    return counts.withColumns(
        {
            "case_rate": expr("loop_cases / n_cases"),
            "event_rate": expr("n_loops / n_events"),
        }
    )


def path_rate(log: EventLog, src: str, dst: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction (`rate`) of each cohort's cases in which `dst` directly follows `src` at least once."""
    is_target_edge = expr(IS_STEP) & (col("src") == src) & (col("dst") == dst)
    counts = (
        directly_follows(log, by)
        .groupBy(*by)
        .agg(
            total(when(col("kind") == "start", col("n"))).alias("n_cases"),
            total(when(is_target_edge, col("n_cases"))).alias("path_cases"),
        )
    )
    return counts.withColumn("rate", try_divide("path_cases", "n_cases"))


def compare_cohorts(
    log: EventLog, attribute: str, cohort_a: str, cohort_b: str
) -> DataFrame:
    """Compare two cohorts' case share and median gap per step edge. Differences are `cohort_b` minus `cohort_a`."""
    filtered_log = log.where(col(attribute).isin(cohort_a, cohort_b))
    edges = _with_cohort_size(
        performance_map(filtered_log, [attribute]), [attribute]
    ).where(IS_STEP)
    aggregates = []
    for suffix, cohort in {"a": cohort_a, "b": cohort_b}.items():
        in_cohort = col(attribute) == cohort
        aggregates.append(
            total(when(in_cohort, expr("n_cases / cohort_size"))).alias(
                f"share_{suffix}"
            )
        )
        aggregates.append(
            F.max(when(in_cohort, col("median_gap_s"))).alias(f"median_{suffix}_s")
        )
    return (
        edges.groupBy("src", "dst")
        .agg(*aggregates)
        .selectExpr(
            "src",
            "dst",
            "share_a",
            "share_b",
            "share_b - share_a AS share_diff",
            "median_a_s",
            "median_b_s",
            "median_b_s - median_a_s AS median_diff_s",
        )
    )


def find_bottlenecks(log: EventLog, by: Sequence[str], top_n: int) -> DataFrame:
    """Return each cohort's `top_n` edges by total transition time, with their share of the cohort's total."""
    edges = (
        steps(log, by)
        .groupBy(*by, "src", "dst")
        .agg(count("gap_s").alias("n"), F.sum("gap_s").alias("total_s"))
    )
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(desc("total_s"), "src", "dst")
    )
    ranked_edges = edges.where("n > 0").withColumns(
        {"time_share": share_of_total("total_s", by), "edge_rank": rank.cast("long")}
    )
    return ranked_edges.where(col("edge_rank") <= top_n)


def eventually_follows(log: EventLog) -> DataFrame:
    """Count how often `dst` occurs anywhere after `src` in a case, with the mean gap, for each activity pair.

    Event pairs are never materialized. For each activity in a case, running sums track the number of earlier
    occurrences and the sum of their times. Null timestamps sort last, so they never precede a non-null one.
    """
    join_sizes = log.events.groupBy(*log.case).agg(
        (count("*") * count_distinct("activity")).alias("_rows")
    )
    log = log.sized_for(join_sizes.agg(total("_rows")).first()[0])
    src_activities = log.events.groupBy(*log.case, col("activity").alias("src")).agg(
        F.min("ts").alias("_first")
    )
    expanded_log = log.join_cases(src_activities).where(
        expr("ts IS NULL OR ts >= _first")
    )
    event_cols = {
        "_hit": (col("activity") == col("src")).cast("int"),
        "_offset": elapsed_time(col("_first"), col("ts")),
    }
    running_totals = expanded_log.with_events(
        expanded_log.events.withColumns(event_cols)
    ).scan(
        within=["src"],
        _hits=running_sum(col("_hit")),
        _offsets=running_sum(expr("_hit * _offset")),
    )
    case_totals = (
        running_totals.where("_hits > _hit")
        .groupBy(*log.case, "src", col("activity").alias("dst"))
        .agg(
            expr("sum(_hits - _hit) AS n_pairs"),
            expr("sum(_hits - _hit) FILTER (WHERE ts IS NOT NULL) AS timed_pairs"),
            expr("sum(_hits * _offset - _offsets) AS total_gap_s"),
        )
    )
    return case_totals.groupBy("src", "dst").agg(
        F.sum("n_pairs").alias("n_pairs"),
        count("*").alias("n_cases"),
        (F.sum("total_gap_s") / F.sum("timed_pairs")).alias("mean_gap_s"),
    )


def weekly_drift(log: EventLog) -> DataFrame:
    """Compute process map size and week-over-week drift, grouping cases by their start week.

    `drift` is the total variation distance between the edge shares of a week and the previous week.
    """
    week_start = floor_timestamp(col("case_start"), SECONDS_PER_UNIT["week"]).cast(
        "date"
    )
    edges = (
        case_edges(log)
        .withColumn("week_start", week_start)
        .groupBy("week_start", *EDGE_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )
    edges = _with_cohort_size(
        edges.where("week_start IS NOT NULL"), ["week_start"]
    ).where(IS_STEP)
    # Emit each edge twice: once for its own week and once as the baseline for the next week.
    paired_edges = (
        edges.withColumn("share", share_of_total("n", ["week_start"]))
        .withColumn("is_own", explode(lit([True, False])))
        .groupBy(
            expr("date_add(week_start, IF(is_own, 0, 7)) AS week_start"), "src", "dst"
        )
        .agg(
            *[
                F.max(when(col("is_own"), col(name))).alias(name)
                for name in ("cohort_size", "n", "share")
            ],
            expr("max(share) FILTER (WHERE NOT is_own) AS share_before"),
        )
    )
    has_previous_week = "count(share_before) > 0"
    weekly_stats = paired_edges.groupBy("week_start").agg(
        F.max("cohort_size").alias("n_cases"),
        F.sum("n").alias("n_steps"),
        count("n").alias("n_edges"),
        expr(
            f"IF({has_previous_week}, sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2, NULL) AS drift"
        ),
        expr(
            f"IF({has_previous_week}, count_if(share_before IS NULL), NULL) AS n_new_edges"
        ),
    )
    return weekly_stats.where("n_edges > 0")
