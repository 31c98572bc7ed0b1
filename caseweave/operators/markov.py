"""Markov chain analysis of the process map: trace anomaly scores and expected remaining steps and time."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from caseweave.functions.numbers import total
from caseweave.functions.times import elapsed_time
from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import following
from caseweave.operators.process_map import EDGE_COLUMNS, case_edges
from caseweave.operators.skew import aggregate_by_key, lookup_join
from caseweave.operators.small_groups import apply_per_group
from caseweave.sources.storage import materialize


def score_trace_anomalies(log: EventLog) -> DataFrame:
    """Compute each case's `n_steps`, their mean negative log-probability (`score`) and the `lowest_probability`.

    Transition probabilities are estimated from the log itself with add-one smoothing. Start and end count as steps.
    """
    edges = materialize(case_edges(log).drop("ts", "case_start"))
    edge_counts = materialize(edges.groupBy(*EDGE_COLUMNS).agg(F.sum("n").alias("n")))
    n_activities = edge_counts.where("kind != 'end'").select("dst").distinct().count()
    n_outgoing = F.sum("n").over(Window.partitionBy(col("kind") == "start", "src"))
    transition_probs = edge_counts.select(
        *EDGE_COLUMNS,
        ((col("n") + 1) / (n_outgoing + n_activities + 1)).alias("probability")
    )
    # Decimal sums are independent of summation order, so identical traces get identical scores.
    neg_log_likelihood = (-F.log("probability") * col("n")).cast("decimal(28,15)")
    return aggregate_by_key(
        lookup_join(edges, transition_probs, EDGE_COLUMNS),
        log.case,
        log.ordering.heavy,
        F.sum("n").alias("n_steps"),
        (F.sum(neg_log_likelihood).cast("double") / F.sum("n")).alias("score"),
        F.min("probability").alias("lowest_probability"),
    )


def expected_remaining_steps_and_time(
    log: EventLog, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the expected number of steps and seconds from each activity to the end of the trace.

    Spark aggregates the log into edge totals, then one linear system over the activities is solved per `by` group.
    """
    events = log.scan(_next=following(col("activity")), _next_ts=following(col("ts")))
    edges = events.groupBy(*by, "activity", "_next").agg(
        count("*").alias("n"),
        total(elapsed_time(col("ts"), col("_next_ts"))).alias("seconds"),
    )
    schema = "activity string, n long, expected_steps double, expected_seconds double"
    return apply_per_group(edges, by, _solve_absorbing_chain, schema)


def _solve_absorbing_chain(edges: list[tuple]) -> list[tuple]:
    index = {
        activity: i for i, activity in enumerate(sorted({edge[0] for edge in edges}))
    }
    visits = np.zeros(len(index), dtype=np.int64)
    transition_counts = np.zeros((len(index), len(index)))
    costs = np.zeros((len(index), 2))
    for activity, next_activity, n, seconds in edges:
        visits[index[activity]] += n
        if next_activity is not None:
            transition_counts[index[activity], index[next_activity]] = n
            costs[index[activity]] += (n, seconds)
    # Every trace ends, so the absorbing state is reachable from each activity and the system has a unique solution.
    expected = np.linalg.solve(
        np.eye(len(index)) - transition_counts / visits[:, None],
        costs / visits[:, None],
    )
    return [
        (activity, int(visits[row]), *np.maximum(expected[row], 0).tolist())
        for activity, row in index.items()
    ]
