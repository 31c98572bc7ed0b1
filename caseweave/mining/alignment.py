"""Optimal alignments (Adriansyah, van Dongen and van der Aalst, 2011), alignment-guided replay, and precision.

`nets` maps names to Petri nets. If `by` lists the case columns that identify a process, each key is a tuple of those
columns' values followed by the name, and each case is checked only against the nets of its own process.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    avg,
    bit_xor,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from caseweave.functions.numbers import total
from caseweave.mining import walks
from caseweave.mining.markings import can_be_aligned
from caseweave.mining.nets import PetriNet
from caseweave.mining.replay import TOKEN_COUNT_COLUMNS, replay_fitness
from caseweave.mining.trace_walks import WalkReport, walk_traces
from caseweave.operators.event_log import EventLog
from caseweave.operators.reports import union_all
from caseweave.operators.traces import collect_in_chunk_order
from caseweave.sources.tables import create_small_df

MOVE_KINDS = ("sync_moves", "log_moves", "model_moves", "silent_moves")

_MOVE_COUNTS_REPORT = WalkReport(
    walks.move_counts, ", ".join(f"{kind} long" for kind in MOVE_KINDS)
)
_MOVE_TEXTS_REPORT = WalkReport(walks.move_texts, "moves string")
_TOKEN_COUNTS_REPORT = WalkReport(
    walks.token_counts,
    "produced long, consumed long, unknown_events long, changes array<long>, lows array<long>",
)
_ACTIVITY_MOVES_REPORT = WalkReport(
    walks.moves_by_activity,
    "by_activity array<struct<activity: string, sync_moves: long, log_moves: long, model_moves: long>>",
)
_HISTORIES_REPORT = WalkReport(
    walks.histories,
    "judged array<struct<high: long, low: long, n_allowed: long, symbol: long>>",
)


def align_traces(
    log: EventLog, nets: dict[str, PetriNet], with_moves: bool = False
) -> DataFrame:
    """Return an optimal alignment's `cost`, `MOVE_KINDS`, `fitness` and optional JSON `moves` per `net` and case.

    Log moves and visible model moves cost 1. Ties are broken by fewest silent moves, then fewest log moves. Nets
    that are unbounded or have no complete run are excluded.
    """
    reports = (
        [_MOVE_COUNTS_REPORT, _MOVE_TEXTS_REPORT]
        if with_moves
        else [_MOVE_COUNTS_REPORT]
    )
    aligned = _with_alignment_cost(
        walk_traces(log, nets, "align", reports, combine=_aggregate_segments)
    )
    move_exprs = ["'[' || substring(moves, 2) || ']' AS moves"] if with_moves else []
    return aligned.select(
        "net", *log.case, "cost", *MOVE_KINDS, "fitness", *map(expr, move_exprs)
    )


def count_activity_deviations(log: EventLog, nets: dict[str, PetriNet]) -> DataFrame:
    """Count moves by kind, and cases with a log or model move, per `net` and `activity`.

    Excludes the same nets as `align_traces`. Remaining ties between alignments are broken by fewest log moves,
    then fewest model moves, on the activities that come first in code point order.
    """
    kinds = MOVE_KINDS[:3]
    moves = walk_traces(log, nets, "align", [_ACTIVITY_MOVES_REPORT], by_activity=True)
    moves = moves.select("net", *log.case, inline("by_activity"))
    if log.ordering.heavy:
        moves = moves.groupBy("net", *log.case, "activity").agg(
            *[F.sum(kind).alias(kind) for kind in kinds]
        )

    def get_alignable_net_labels(names: pa.Array) -> pa.Array:
        labels = [
            nets[name].labels if can_be_aligned(nets[name]) else []
            for name in names.to_pylist()
        ]
        return pa.array(labels, pa.list_(pa.string()))

    activity_col = explode(arrow_udf(get_alignable_net_labels, "array<string>")("net"))
    return (
        union_all(
            [moves, _build_net_keys(log, nets).withColumn("activity", activity_col)]
        )
        .groupBy("net", "activity")
        .agg(
            *[total(kind).alias(kind) for kind in kinds],
            expr("count_if(log_moves > 0) AS cases_log_move"),
            expr("count_if(model_moves > 0) AS cases_model_move"),
        )
    )


def summarize_alignments(aligned: DataFrame, by: Sequence[str] = ("net",)) -> DataFrame:
    """Aggregate alignments into trace counts, mean fitness and move totals, counting each case once."""
    return aligned.groupBy(*by).agg(
        count("*").alias("num_traces"),
        expr("count_if(cost = 0) AS fitting_traces"),
        avg("fitness").alias("avg_fitness"),
        *[total(kind).alias(kind) for kind in MOVE_KINDS],
    )


def estimate_fitness(
    log: EventLog,
    nets: dict[str, PetriNet],
    error: float = 0.01,
    failure_prob: float = 1e-4,
) -> DataFrame:
    """Estimate each net's mean alignment fitness to within `error`, with probability at least 1 - `failure_prob`.

    Fitness lies between 0 and 1, so Hoeffding's inequality gives a sample size independent of the size of the log.
    Cases are sampled by a hash of their id before any shuffle, so the sample is deterministic.
    """
    n_cases = log.events.select(*log.case).distinct().count()
    sample_size = math.log(2 / failure_prob) / (2 * error**2)
    n_buckets = 1 << 40
    sampled_log = log.where(
        pmod(xxhash64(*log.case), lit(n_buckets))
        < n_buckets * sample_size / max(n_cases, 1)
    )
    return (
        align_traces(sampled_log, nets)
        .groupBy("net")
        .agg(
            lit(n_cases).cast("long").alias("num_traces"),
            avg("fitness").alias("approx_fitness"),
            count("*").alias("n_aligned"),
        )
    )


def guided_replay(log: EventLog, nets: dict[str, PetriNet]) -> DataFrame:
    """Run token replay on arbitrary nets. The columns match `token_replay`, as do the results on plain nets.

    Every event fires a transition with its label, whether enabled or not. An optimal alignment determines which
    transition fires and which silent transitions fire in between, so a fitting trace is never penalized. If the net
    is unbounded or has no complete run, the replay searches for a run that matches the trace, and falls back to
    the fewest silent steps per event. That search misses only runs in which silent transitions alone accumulate
    tokens in a place for later events.
    """
    replayed = _with_token_counts(
        walk_traces(
            log, nets, "replay", [_TOKEN_COUNTS_REPORT], combine=_aggregate_segments
        )
    )
    return replayed.select(
        "net",
        *log.case,
        *TOKEN_COUNT_COLUMNS,
        "unknown_events",
        replay_fitness().alias("fitness"),
    )


def score_cases(log: EventLog, nets: dict, by: Sequence[str] = ()) -> DataFrame:
    """Compute `status`, `n_events`, both fitness metrics, and token and move counts per `net` and case in one pass.

    The status is 'unbounded' if a place other than the sink is unbounded, 'no_run' if the net has no complete run,
    and 'aligned' otherwise. Nets that can't be aligned are still replayed, but their `alignment_fitness` is null.
    """
    replayed = walk_traces(
        log,
        nets,
        "replay",
        [_MOVE_COUNTS_REPORT, _TOKEN_COUNTS_REPORT],
        by,
        combine=_aggregate_segments,
    )
    scored = _with_alignment_cost(_with_token_counts(replayed)).withColumnRenamed(
        "fitness", "alignment_fitness"
    )
    return scored.withColumns(
        {"n_events": expr("sync_moves + log_moves"), "replay_fitness": replay_fitness()}
    )


def compare_models(log: EventLog, nets: dict, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `score_cases` into means and totals per net. `failed_traces` counts traces that can't be aligned."""
    is_aligned = col("status") == "aligned"
    return (
        union_all([score_cases(log, nets, by), _build_net_keys(log, nets, by)])
        .groupBy(*by, "net")
        .agg(
            count("status").alias("num_traces"),
            total("n_events").alias("n_events"),
            avg("replay_fitness").alias("replay_fitness"),
            *[total(name).alias(name) for name in TOKEN_COUNT_COLUMNS],
            avg("alignment_fitness").alias("alignment_fitness"),
            *[
                total(when(is_aligned, col(kind))).alias(kind)
                for kind in MOVE_KINDS[:3]
            ],
            count_if(~is_aligned).alias("failed_traces"),
        )
    )


def precision(log: EventLog, nets: dict, by: Sequence[str] = ()) -> DataFrame:
    """Compute escaping-edges precision per net, for any kind of net (Munoz-Gama and Carmona, 2010).

    Precision is high when a net allows little behaviour that is absent from the log. An event is evaluated if the
    net can replay its prefix, the activities before it. `allowed` sums the number of labels enabled after each such
    prefix, and `escaping` the number of those that never follow the same prefix in the log.
    """

    def with_prefix_digest(walked: DataFrame, case: list[str]) -> DataFrame:
        preceding_segments = (
            Window.partitionBy(*case, "net")
            .orderBy("piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return walked.withColumn("earlier", bit_xor("digest").over(preceding_segments))

    walked = walk_traces(
        log, nets, "follow", [_HISTORIES_REPORT], by, combine=with_prefix_digest
    )
    keys = [*by, "net"]
    digest_cols = ["earlier"] if log.ordering.heavy else []
    states = walked.select(*keys, *digest_cols, inline("judged")).groupBy(
        *keys, *digest_cols, "high", "low", "n_allowed"
    )
    states = states.agg(
        count("*").alias("n_judged"), count_distinct("symbol").alias("n_seen")
    )
    event_counts = log.events.groupBy(*by).agg(count("*").alias("n_events"))
    net_names = lit(sorted({key[-1] if by else key for key in nets})).cast(
        "array<string>"
    )
    net_keys = _build_net_keys(log, nets, by).withColumn("is_listed", lit(True))
    totals = (
        union_all(
            [states, event_counts.withColumn("net", explode(net_names)), net_keys]
        )
        .groupBy(*keys)
        .agg(
            total("n_events").alias("n_events"),
            total("n_judged").alias("n_judged"),
            total(expr("n_judged * n_allowed")).alias("allowed"),
            total(expr("n_judged * (n_allowed - n_seen)")).alias("escaping"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    return totals.where("is_listed").selectExpr(
        "* EXCEPT (is_listed)", "1 - escaping / greatest(allowed, 1) precision"
    )


def _build_net_keys(log: EventLog, nets: dict, by: Sequence[str] = ()) -> DataFrame:
    schema = StructType(
        [*log.events.select(*by).schema, StructField("net", StringType())]
    )
    return create_small_df(
        log.events.sparkSession, [key if by else (key,) for key in nets], schema
    )


def _with_alignment_cost(walked: DataFrame) -> DataFrame:
    with_cost = walked.withColumn(
        "cost", expr("log_moves + model_moves - silent_moves")
    )
    return with_cost.withColumn(
        "fitness", expr("1 - cost / (sync_moves + log_moves + shortest_run)")
    )


def _with_token_counts(walked: DataFrame) -> DataFrame:
    with_missing = walked.withColumn(
        "missing",
        expr("aggregate(lows, 0L, (missing, low) -> missing - least(low, 0))"),
    )
    return with_missing.withColumn("remaining", expr("produced + missing - consumed"))


def _aggregate_segments(walked: DataFrame, case: list[str]) -> DataFrame:
    """Merge a case's segments: sum counts, concatenate moves, and offset each place's minimum balance by prior changes."""
    keys = [*case, "net", "status", "shortest_run"]
    count_cols = [
        name
        for name, dtype in walked.dtypes
        if dtype == "bigint" and name not in [*keys, "piece", "digest"]
    ]
    agg_exprs = [F.sum(name).alias(name) for name in count_cols]
    if "moves" in walked.columns:
        agg_exprs.append(
            array_join(collect_in_chunk_order(col("moves")), "").alias("moves")
        )
    if "lows" in walked.columns:
        balances = collect_in_chunk_order(struct("changes", "lows"))
        accumulated = aggregate(
            F.slice(balances, 2, size(balances)), balances[0], _accumulate_balances
        )
        agg_exprs += [
            accumulated["changes"].alias("changes"),
            accumulated["lows"].alias("lows"),
        ]
    return walked.groupBy(*keys).agg(*agg_exprs)


def _accumulate_balances(before: Column, piece: Column) -> Column:
    changes = zip_with(before["changes"], piece["changes"], lambda a, b: a + b)
    offset_lows = zip_with(before["changes"], piece["lows"], lambda a, b: a + b)
    return struct(
        changes.alias("changes"),
        zip_with(before["lows"], offset_lows, lambda a, b: least(a, b)).alias("lows"),
    )
