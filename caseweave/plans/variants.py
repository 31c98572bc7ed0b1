"""Trace and variant analysis jobs for the stay log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseweave.activities import MILESTONES
from caseweave.operators import event_log, fragments, prototypes, traces
from caseweave.plans.inputs import read_stay_log


def case_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ordered trace per stay."""
    return traces.build_traces(read_stay_log(spark, data_dir)).select(
        "stay_id",
        "trace",
        "n_events",
        "first_activity",
        "last_activity",
        "start_time",
        "end_time",
    )


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct trace with its frequency, rank and cumulative coverage."""
    ranked_variants = traces.rank_variants(
        traces.count_variants(traces.build_traces(read_stay_log(spark, data_dir)))
    )
    return ranked_variants.selectExpr(
        "variant",
        "n_cases",
        "n_cases / total_cases AS share",
        "variant_rank",
        "covered / total_cases AS cumulative_share",
    )


def approx_frequent_variants(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the variants that account for at least `min_share` of the stays, with approximate counts."""
    return traces.frequent_variants(read_stay_log(spark, data_dir), min_share, error)


def variant_coverage_filter(
    spark: SparkSession, data_dir: str, coverage: float = 0.5
) -> DataFrame:
    """Keep all events of the most frequent variants that together reach the given `coverage` of stays."""
    filtered_log = traces.keep_frequent_variants(
        read_stay_log(spark, data_dir), coverage
    )
    return filtered_log.events.select("event_id", "stay_id", "activity", "variant_rank")


def nearest_frequent_variant(
    spark: SparkSession, data_dir: str, n_prototypes: int = 20
) -> DataFrame:
    """Assign each stay to the nearest frequent variant by edit distance, grouping the long tail of rare variants."""
    return prototypes.nearest_prototypes(read_stay_log(spark, data_dir), n_prototypes)


def filter_activities(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = MILESTONES
) -> DataFrame:
    """Filter the log to the activities in `labels` and list the resulting trace variants."""
    log = read_stay_log(spark, data_dir)
    filtered_variants = traces.filtered_trace_variants(
        log, event_log.filter_activities(log, labels)
    )
    return filtered_variants.selectExpr(
        "skeleton", "n_cases", "n_dropped", "example.stay_id AS example_stay_id"
    )


def frequent_trace_fragments(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find trace fragments of any length that occur in at least two stays and at least `min_share` of all stays."""
    return fragments.frequent_fragments(read_stay_log(spark, data_dir), min_share)
