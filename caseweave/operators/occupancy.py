"""Occupancy and concurrency metrics over case intervals.

The operators take one row per case with an `arrival` and a `departure`. The input is read several times, so it
should be stored or materialized. Running totals use a segmented global sort to avoid a single-partition window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from caseweave.functions.numbers import integer_divide
from caseweave.functions.times import (
    SECONDS_PER_UNIT,
    to_seconds_since_origin,
    elapsed_time,
    from_seconds_since_origin,
    add_seconds,
)
from caseweave.operators.ordering import Ordering, following, running_sum
from caseweave.operators.percentiles import percentile_threshold
from caseweave.operators.skew import sort_merge_join, target_task_count
from caseweave.sources.storage import materialize

# Occupancy quantile at or above which the department is considered crowded.
CROWDED_QUANTILE = 0.75

# Range-max tree used by `peak_concurrency`: one-second leaves and a fan-out of 16, covering about 30,000 years.
CELL_BITS = 4
CELLS_PER_NODE = 1 << CELL_BITS
TREE_LEVELS = 10

# Estimated number of tree nodes read for an interval a few hours long.
TYPICAL_LOOKUPS_PER_INTERVAL = 8

HOURS_PER_BLOCK = 10_000


def occupancy_timeline(intervals: DataFrame, case_keys: Sequence[str]) -> DataFrame:
    """Return the `occupancy` after each arrival (`delta` 1) and departure (`delta` -1) at time `ts`.

    Timestamp ties are ordered by case id, then arrival before departure. Open and reversed intervals are excluded.
    """
    endpoints = intervals.where("arrival <= departure").select(
        *case_keys,
        expr(
            "stack(2, 1, arrival, false, -1, departure, true) AS (delta, ts, _leaves)"
        ),
    )
    timeline = Ordering(endpoints, [], ["ts", *case_keys, "_leaves"]).scan(
        endpoints, occupancy=running_sum(col("delta"))
    )
    return timeline.drop("_leaves")


def peak_concurrency(intervals: DataFrame, case_keys: Sequence[str]) -> DataFrame:
    """Compute each closed interval's `concurrency`: the maximum occupancy between its arrival and departure.

    Times are compared at one-second precision. A range join of intervals to timeline points would be quadratic
    in occupancy. Instead, the timeline is aggregated into a range-max tree of increasingly coarse time cells, and
    each interval reads at most two nodes per level, regardless of its duration or how many others overlap it.
    """
    # Nodes near the root are hot join keys shared by all intervals, so the salt factor grows with the level.
    num_salts = expr(
        f"int(least(ceil(pow(8, level - 1)), {target_task_count(intervals.sparkSession)}))"
    )
    tree = _build_range_max_tree(occupancy_timeline(intervals, case_keys))
    tree = tree.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    lookups = _build_tree_lookups(intervals, case_keys).withColumn(
        "salt", pmod(F.hash(*case_keys), num_salts)
    )
    return (
        sort_merge_join(
            lookups,
            tree,
            ["level", "parent", "salt"],
            intervals.count() * TYPICAL_LOOKUPS_PER_INTERVAL,
        )
        .groupBy(*case_keys)
        .agg(
            expr(
                "max(array_max(slice(peaks, first_slot + 1, last_slot - first_slot + 1))) AS concurrency"
            )
        )
    )


def _build_range_max_tree(timeline: DataFrame) -> DataFrame:
    """Return one row per non-empty (level, parent) node, with each child cell's maximum occupancy in `peaks`."""
    peaks_sql = ", ".join(
        f"max(IF(cell % {CELLS_PER_NODE} = {slot}, occupancy, NULL))"
        for slot in range(CELLS_PER_NODE)
    )
    cells_sql = ", ".join(
        f"shiftright(clock, {level * CELL_BITS})" for level in range(TREE_LEVELS)
    )
    return (
        timeline.select("occupancy", to_seconds_since_origin(col("ts")).alias("clock"))
        .selectExpr("occupancy", f"posexplode(array({cells_sql})) AS (level, cell)")
        .groupBy("level", shiftright("cell", CELL_BITS).alias("parent"))
        .agg(expr(f"array({peaks_sql}) AS peaks"))
    )


def _build_tree_lookups(intervals: DataFrame, case_keys: Sequence[str]) -> DataFrame:
    """Return, per interval and level, the range of fully covered cells and the parent nodes at both ends.

    Any parents in between are fully covered by the interval, so they are handled as cells at the next level.
    """
    shift_bits = f"level * {CELL_BITS}"
    left_parent, right_parent = (
        f"shiftright({bound}_cell, {CELL_BITS})" for bound in ("first", "last")
    )
    return (
        intervals.where("arrival <= departure")
        .select(
            *case_keys,
            to_seconds_since_origin(col("arrival")).alias("first_second"),
            to_seconds_since_origin(col("departure")).alias("last_second"),
            expr(f"explode(sequence(0, {TREE_LEVELS - 1})) AS level"),
        )
        .withColumn(
            "first_cell", expr(f"shiftright(first_second - 1, {shift_bits}) + 1")
        )
        .withColumn("last_cell", expr(f"shiftright(last_second + 1, {shift_bits}) - 1"))
        .where("first_cell <= last_cell")
        .withColumn(
            "parent",
            expr(
                f"explode(IF({left_parent} = {right_parent}, array({left_parent}), array({left_parent}, {right_parent})))"
            ),
        )
        .withColumn(
            "first_slot",
            expr(f"int(greatest(first_cell - parent * {CELLS_PER_NODE}, 0))"),
        )
        .withColumn(
            "last_slot",
            expr(
                f"int(least(last_cell - parent * {CELLS_PER_NODE}, {CELLS_PER_NODE - 1}))"
            ),
        )
    )


def flag_crowded(
    cases: DataFrame, quantile: float = CROWDED_QUANTILE
) -> tuple[DataFrame, int | None]:
    """Add `threshold` (a quantile of `concurrency`) and `crowded_flag`, and return the result with the threshold."""
    threshold = percentile_threshold(cases, "concurrency", quantile)
    threshold_col = lit(threshold).cast("long")
    return (
        cases.withColumns(
            {
                "threshold": threshold_col,
                "crowded_flag": col("concurrency") >= threshold_col,
            }
        ),
        threshold,
    )


def _census_changes(intervals: DataFrame) -> DataFrame:
    """Return `n_arrivals` and the net census `change` for each timestamp with an arrival or departure."""
    endpoints = intervals.where("arrival < departure").selectExpr(
        "stack(2, 1, arrival, -1, departure) AS (delta, ts)"
    )
    changes = endpoints.groupBy("ts").agg(
        F.sum("delta").alias("change"), expr("count_if(delta = 1) AS n_arrivals")
    )
    return materialize(changes)


def hourly_census(intervals: DataFrame) -> DataFrame:
    """Compute census metrics for each occupied clock hour, treating intervals as [arrival, departure)."""
    seconds_per_hour = SECONDS_PER_UNIT["hour"]
    changes = _census_changes(intervals)
    census_periods = Ordering(changes, [], ["ts"]).scan(
        changes, census=running_sum(col("change")), until=following(col("ts"))
    )
    inclusive_end = col("until") - expr("INTERVAL '0.000001' SECOND")
    first_hour, last_hour = (
        integer_divide(to_seconds_since_origin(ts), seconds_per_hour)
        for ts in (col("ts"), inclusive_end)
    )
    # A far-future departure can span millions of hours, so repartition by block before exploding into hours.
    blocks = sequence(first_hour, last_hour, lit(HOURS_PER_BLOCK))
    hours = sequence(col("block"), least(col("block") + HOURS_PER_BLOCK - 1, last_hour))
    hour_start = col("hour_start")
    overlap_seconds = elapsed_time(
        greatest("ts", hour_start),
        least("until", add_seconds(hour_start, seconds_per_hour)),
    )
    return (
        census_periods.where("census > 0")
        .withColumn("block", explode(blocks))
        .repartition(target_task_count(intervals.sparkSession), "block")
        .withColumn("hour", explode(hours))
        .withColumn(
            "hour_start", from_seconds_since_origin(col("hour") * seconds_per_hour)
        )
        .groupBy("hour_start")
        .agg(
            expr("sum(IF(ts <= hour_start, census, n_arrivals)) AS n_present"),
            expr("sum(IF(ts >= hour_start, n_arrivals, 0)) AS n_arrivals"),
            (F.sum(col("census") * overlap_seconds) / seconds_per_hour).alias(
                "mean_census"
            ),
            F.max("census").alias("peak_census"),
        )
    )


def crowding_episodes(
    intervals: DataFrame, quantile: float = CROWDED_QUANTILE
) -> DataFrame:
    """Return the contiguous periods in which the census is at or above its arrival-weighted quantile."""
    changes = _census_changes(intervals)
    time_ordering = Ordering(changes, [], ["ts"])
    census_df = materialize(
        time_ordering.scan(changes, census=running_sum(col("change")))
    )
    threshold = lit(
        percentile_threshold(census_df, "census", quantile, weight="n_arrivals")
    ).cast("long")
    is_crowded = col("census") >= threshold
    was_crowded = col("census") - col("change") >= threshold
    with_episode_ids = time_ordering.scan(
        census_df.where(is_crowded | was_crowded),
        episode=running_sum((~was_crowded).cast("int")),
    )
    return (
        with_episode_ids.groupBy("episode")
        .agg(
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
            F.max("census").alias("peak_census"),
            F.sum(when(is_crowded, col("n_arrivals"))).alias("n_arrivals"),
        )
        .withColumn("threshold", threshold)
        .drop("episode")
    )
