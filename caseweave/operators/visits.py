"""Features that span multiple stays: visit history, recent arrivals and episodes of care.

Inputs have one row per `stay_id`. They are scanned several times and should be stored or materialized. A single
placeholder patient may account for a large share of the stays, so these operators avoid pairwise self-joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from caseweave.functions.times import SECONDS_PER_UNIT, elapsed_time, add_seconds
from caseweave.operators.components import connected_components, relabel_nodes
from caseweave.operators.ordering import Ordering, earlier_max, last_known, running_sum
from caseweave.operators.skew import salted_join
from caseweave.sources.storage import materialize

RETURN_HOURS = 72
HISTORY_HOURS = 720


def add_lookback_features(
    stays: DataFrame, keys: Sequence[str], lookback_hours: int
) -> DataFrame:
    """Add point-in-time features as of each arrival, computed over the stays with the same `keys`.

    Adds `visit_no`, the row number by arrival and stay id; `last_departure`, the latest departure at or before the
    arrival; and `n_recent`, the number of stays that arrived strictly earlier and within `lookback_hours`. Uses a
    sweep line: each stay is unpivoted into four timeline events, and the features are running aggregates over them.
    """
    # `_rank` breaks timestamp ties: departures first, then arrivals that read the features, then count updates.
    stack_sql = f"""stack(4,
        departure, 0, 0, NULL,
        arrival, 1, 0, _stay,
        arrival, 2, 1, NULL,
        arrival + INTERVAL '{lookback_hours}' HOUR, 3, -1, NULL
    ) AS (_at, _rank, _change, _looking_stay)"""
    timeline = stays.withColumn("_stay", struct("*")).selectExpr(
        *keys, "stay_id", stack_sql
    )
    is_arrival = col("_rank") == 1
    features = Ordering(timeline, keys, ["_at", "_rank", "stay_id"]).scan(
        timeline,
        visit_no=running_sum(is_arrival.cast("int")),
        last_departure=earlier_max(when(col("_rank") == 0, col("_at"))),
        n_recent=running_sum(col("_change")),
    )
    return features.where(is_arrival).select(
        "_looking_stay.*", "visit_no", "last_departure", "n_recent"
    )


def visit_history(
    stays: DataFrame,
    return_hours: int = RETURN_HOURS,
    history_hours: int = HISTORY_HOURS,
) -> DataFrame:
    """Return valid stays of known patients with lookback features, `hours_since` the last departure and `is_return`."""
    history = add_lookback_features(
        stays.where("subject_id IS NOT NULL AND arrival < departure"),
        ["subject_id"],
        history_hours,
    )
    history = history.withColumn(
        "hours_since", elapsed_time(col("last_departure"), col("arrival"), "hour")
    )
    return history.withColumn(
        "is_return", coalesce(col("hours_since") <= return_hours, lit(False))
    )


def _sessionize_returns(stays: DataFrame, return_hours: int) -> DataFrame:
    """Sessionize each patient's stays with a gap of at most `return_hours`. `episode` is the session's first stay id."""
    is_linkable = "subject_id IS NOT NULL AND (arrival < departure) IS TRUE"
    linkable_stays = stays.where(is_linkable)
    by_patient = Ordering(linkable_stays, ["subject_id"], ["arrival", "stay_id"])
    with_cutoff = by_patient.scan(
        linkable_stays,
        _reach=earlier_max(
            add_seconds(col("departure"), return_hours * SECONDS_PER_UNIT["hour"])
        ),
    )
    with_session_starts = with_cutoff.withColumn(
        "_head", expr("IF(arrival <= _reach, NULL, stay_id)")
    )
    sessionized = by_patient.scan(
        with_session_starts, _last_head=last_known(col("_head"))
    )
    unlinkable_stays = stays.where(f"NOT ({is_linkable})").selectExpr(
        "stay_id", "hadm_id", "stay_id AS episode"
    )
    return sessionized.selectExpr(
        "stay_id", "hadm_id", "coalesce(_head, _last_head) AS episode"
    ).unionByName(unlinkable_stays)


def link_episodes(stays: DataFrame, return_hours: int = RETURN_HOURS) -> DataFrame:
    """Return each stay's `episode_id` and `episode_size`, linking transitively by return visits and shared admissions.

    Return visits are sessionized in one ordered pass per patient. Only admissions that span multiple sessions
    become edges in the connected components graph.
    """
    sessionized = materialize(_sessionize_returns(stays, return_hours))
    admitted = sessionized.where("hadm_id IS NOT NULL").select(
        "hadm_id", col("episode").alias("a")
    )
    shared_admissions = (
        admitted.groupBy("hadm_id")
        .agg(F.min("a").alias("b"), F.max("a").alias("_last"))
        .where("b != _last")
    )
    edges = salted_join(admitted, shared_admissions, ["hadm_id"], spread_by=["a"])
    episode_stays = materialize(
        relabel_nodes(
            sessionized.drop("hadm_id"), ["episode"], connected_components(edges)
        )
    )
    episodes = episode_stays.groupBy("episode").agg(
        F.min("stay_id").alias("episode_id"), count("*").alias("episode_size")
    )
    return salted_join(
        episode_stays, episodes, ["episode"], spread_by=["stay_id"]
    ).drop("episode")
