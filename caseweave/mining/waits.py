"""How long tokens wait on the places of plain nets, in built-in functions only."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, row_number

from caseweave.functions.times import elapsed_time
from caseweave.mining.nets import SOURCE, PetriNet
from caseweave.operators.event_log import EventLog, filter_activities
from caseweave.operators.ordering import earlier_max, running_sum
from caseweave.operators.percentiles import (
    histogram,
    non_null_count,
    summarize_histogram,
)
from caseweave.operators.reports import merge_reports, union_all
from caseweave.operators.skew import repartition_if_large
from caseweave.sources.storage import materialize
from caseweave.sources.tables import create_small_df


def _build_arc_rows(nets: dict[str, PetriNet]) -> list[tuple]:
    """Per label, net and place that it touches: the tokens that it takes and puts, and those there at the start."""
    return [
        (
            step.label,
            name,
            place,
            int(place in step.inputs),
            int(place in step.outputs),
            int(place == SOURCE),
        )
        for name, net in nets.items()
        for step in net.transitions
        for place in {*step.inputs, *step.outputs}
    ]


def compute_token_waits(log: EventLog, nets: dict[str, PetriNet]) -> DataFrame:
    """One row per token that a replay passes between two timed events: case, `net`, `place`, `activity`, `wait_s`.

    A place gives up its tokens in the order it got them, so the k-th token taken from it is the k-th put there. An
    event finds no token if it drives the place's deficit higher than ever before. The tie-break must be unique.
    """
    arcs = _build_arc_rows(nets)
    schema = (
        "activity string, net string, place string, takes long, puts long, initial long"
    )
    events = filter_activities(
        log, list(dict.fromkeys(label for label, *_ in arcs))
    ).events
    events = events.select(*dict.fromkeys([*log.case, *log.ordering.order, "activity"]))
    if not log.ordering.heavy:
        # The join repeats an event for every place that it touches, so the events are shuffled before it.
        events = repartition_if_large(
            events.repartition(*log.case), log.case, log.ordering.heavy.n_rows
        )
    moves = events.join(
        broadcast(create_small_df(events.sparkSession, arcs, schema)), "activity"
    )
    within = ["net", "place"]
    counted = log.ordering.scan(
        moves, within, n_taken=running_sum(col("takes")), n_put=running_sum(col("puts"))
    )
    counted = counted.withColumn("deficit", expr("n_taken - (n_put - puts) - initial"))
    counted = log.ordering.scan(counted, within, worst=earlier_max(col("deficit")))
    ends = """stack(2,
        IF(puts = 1, n_put + initial, NULL), ts, NULL, NULL,
        IF(takes = 1 AND deficit <= greatest(worst, 0), n_taken - greatest(worst, 0), NULL), NULL, ts, activity
    ) AS (token, put_at, taken_at, activity)"""
    tokens = counted.select(*log.case, *within, expr(ends)).where("token IS NOT NULL")
    tokens = merge_reports([tokens], [*log.case, *within, "token"])
    waits = tokens.withColumn(
        "wait_s", elapsed_time(col("put_at"), col("taken_at")).cast("long")
    )
    return waits.where("wait_s IS NOT NULL").select(
        *log.case, *within, "activity", "wait_s"
    )


def _count_waits(log: EventLog, nets: dict[str, PetriNet], by: list[str]) -> DataFrame:
    """The `token_waits` with their `count`. `n_cases` counts a case once in each group, at its shortest wait."""
    waits = compute_token_waits(log, nets)
    keys = [*log.case, *by]
    if not log.ordering.heavy:
        is_shortest = (
            row_number().over(Window.partitionBy(*keys).orderBy("wait_s")) == 1
        )
        return waits.withColumns({"count": lit(1), "n_cases": is_shortest.cast("int")})
    # A heavy case's waits lie in many tasks, and a window would gather them in one.
    waits = materialize(waits.groupBy(*keys, "wait_s").count())
    return union_all(
        [
            waits,
            waits.groupBy(*keys).agg(
                F.min("wait_s").alias("wait_s"), lit(1).alias("n_cases")
            ),
        ]
    )


def summarize_waiting_times(log: EventLog, nets: dict[str, PetriNet]) -> DataFrame:
    """Per `net`, `place` and consuming `activity`: the number of waits and cases, their sum, median and maximum."""
    by = ["net", "place", "activity"]
    most_moves = max(
        Counter(label for label, *_ in _build_arc_rows(nets)).values(), default=1
    )
    log = log.sized_for(log.ordering.heavy.n_rows * most_moves)
    waits = log.per_case(partial(_count_waits, nets=nets, by=by))
    waits = materialize(
        waits.groupBy(*by, "wait_s").agg(
            *[F.sum(name).alias(name) for name in ("count", "n_cases")]
        )
    )
    times = summarize_histogram(
        histogram(waits, "wait_s", by, weight="count"),
        by,
        {"median_s": 0.5},
        non_null_count().alias("n_waits"),
        expr("sum(value * weight) AS total_s"),
        F.max("value").alias("max_s"),
    )
    cases = waits.groupBy(*by).agg(F.sum("n_cases").alias("n_cases"))
    return merge_reports([times, cases], by).select(
        *by, "n_waits", "n_cases", "total_s", "median_s", "max_s"
    )
