"""Jobs that check how well stays conform to process models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caseweave.activities import TRIAGE
from caseweave.mining import alignment, replay, rules
from caseweave.mining.alpha import discover_alpha
from caseweave.mining.miners import MINERS, run_all_miners
from caseweave.mining.nets import collect_net, collect_nets
from caseweave.mining.waits import summarize_waiting_times
from caseweave.operators.cases import activity_case_attribute
from caseweave.operators.stays import is_triaged, filter_triaged
from caseweave.operators.traces import materialize_trace_chunks
from caseweave.plans.inputs import (
    BY_ACUITY,
    BY_PATHWAY,
    read_care_nets,
    read_pathway_log,
    read_stay_log,
)
from caseweave.sources.storage import resolve_output_dir
from caseweave.sources.tables import write_stage


def alpha_replay_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover a Petri net from the triaged stays with the alpha miner, and compute its token replay fitness on them."""
    log = filter_triaged(read_stay_log(spark, data_dir), reused=True)
    replay_results = replay.token_replay(
        log, {"alpha": collect_net(discover_alpha(log))}
    )
    return replay.summarize_replay(replay_results).drop("fitting_traces")


def token_replay_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stay on each care net without silent transitions or duplicate labels."""
    return replay.token_replay(
        read_stay_log(spark, data_dir),
        replay.filter_plain_nets(read_care_nets(spark, data_dir)),
    )


def token_replay_silent_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stay on each care net that has silent transitions or duplicate labels."""
    nets = {
        name: net
        for name, net in read_care_nets(spark, data_dir).items()
        if not net.is_plain
    }
    return alignment.guided_replay(read_stay_log(spark, data_dir), nets)


def deviation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and remaining tokens at each place when stays are replayed on the plain care nets."""
    return replay.count_place_deviations(
        read_stay_log(spark, data_dir),
        replay.filter_plain_nets(read_care_nets(spark, data_dir)),
    )


def replay_fitness_by_acuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize token replay fitness per plain care net and acuity."""
    acuities = activity_case_attribute(
        read_stay_log(spark, data_dir), TRIAGE, "acuity"
    ).where(is_triaged())
    replay_results = token_replay_cases(spark, data_dir).join(
        acuities.hint("merge"), "stay_id"
    )
    return replay.summarize_replay(replay_results, ["net", *BY_ACUITY])


def align_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an optimal alignment of every stay with each care net, including its sequence of moves."""
    return alignment.align_traces(
        read_stay_log(spark, data_dir), read_care_nets(spark, data_dir), with_moves=True
    )


def compare_nets_by_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the care nets by mean alignment fitness and move totals."""
    return alignment.summarize_alignments(
        alignment.align_traces(
            read_stay_log(spark, data_dir), read_care_nets(spark, data_dir)
        )
    )


def approx_alignment_fitness(
    spark: SparkSession, data_dir: str, error: float = 0.01
) -> DataFrame:
    """Estimate each care net's mean alignment fitness from a sample whose size doesn't grow with the log."""
    return alignment.estimate_fitness(
        read_stay_log(spark, data_dir), read_care_nets(spark, data_dir), error
    )


def alignment_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log moves (unexpected events) and model moves (skipped steps) per care net and activity."""
    return alignment.count_activity_deviations(
        read_stay_log(spark, data_dir), read_care_nets(spark, data_dir)
    )


def net_precision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each care net's precision, which penalizes behaviour the net allows but the log never shows.

    Fitness alone favours the most permissive net. The same metrics for the three nets mined from the triaged stays
    are written to `mined_precision`.
    """
    log = read_stay_log(spark, data_dir)
    triaged_log = materialize_trace_chunks(filter_triaged(log))
    mined_precision = alignment.precision(
        triaged_log, collect_nets(run_all_miners(triaged_log)[0])
    )
    write_stage(
        mined_precision,
        resolve_output_dir(spark, output_dir, "net-precision"),
        "mined_precision",
    )
    return alignment.precision(log, read_care_nets(spark, data_dir))


def net_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bottlenecks from the waiting time at each place of the plain care nets, timing parallel branches separately."""
    return summarize_waiting_times(
        read_stay_log(spark, data_dir),
        replay.filter_plain_nets(read_care_nets(spark, data_dir)),
    )


def conformance_per_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's replay and alignment fitness on the three nets mined from its own pathway."""
    log = materialize_trace_chunks(read_pathway_log(spark, data_dir))
    scores = alignment.score_cases(
        log, collect_nets(run_all_miners(log, BY_PATHWAY)[0], BY_PATHWAY), BY_PATHWAY
    )
    metric_columns = {
        "status": "status",
        "alignment": "alignment_fitness",
        "replay": "replay_fitness",
    }
    miner_aggs = [
        F.max(when(col("net") == miner, col(column))).alias(f"{miner}_{metric}")
        for miner in MINERS
        for metric, column in metric_columns.items()
    ]
    return scores.groupBy(*log.case).agg(
        F.max("n_events").alias("n_events"), *miner_aggs
    )


def discover_care_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = rules.MIN_SUPPORT,
    min_confidence: float = rules.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine each pathway's ordering rules that meet the support and confidence thresholds, and write their violations."""
    discovered_rules, violations = rules.discover_rules(
        read_pathway_log(spark, data_dir), BY_PATHWAY, min_support, min_confidence
    )
    write_stage(
        violations, resolve_output_dir(spark, output_dir, "care-rules"), "violations"
    )
    return discovered_rules
