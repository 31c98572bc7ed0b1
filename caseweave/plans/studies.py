"""End-to-end studies that read input data, discover Petri nets and evaluate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from caseweave.activities import ACTIVITIES, TRIAGE
from caseweave.concurrency import run_concurrently
from caseweave.mining.alignment import compare_models, guided_replay, precision
from caseweave.mining.miners import MINERS, run_all_miners
from caseweave.mining.nets import SINK, SOURCE, collect_nets, load_net
from caseweave.mining.trees import tree_to_json
from caseweave.operators import statistics
from caseweave.operators.cases import select_cases
from caseweave.operators.event_log import as_event_log
from caseweave.operators.log_build import STAY_KEY
from caseweave.operators.ordering import Ordering, position, running_sum
from caseweave.operators.reports import merge_reports
from caseweave.operators.skew import (
    skewed_keys_from_counts,
    required_partition_count,
    target_task_count,
)
from caseweave.operators.stays import as_stay_log
from caseweave.operators.traces import materialize_trace_chunks
from caseweave.plans.building import build_clean_event_log
from caseweave.plans.cohorts import run_cohort_study
from caseweave.plans.discovery import run_mining_study
from caseweave.plans.inputs import resolve_log_path
from caseweave.sources.csv import read_event_log
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.sources.tables import bucketed_stage, read_stage, write_stage


def run_plain_log_study(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    log_path: str | None = None,
    log_format: str = "parquet",
    case: str = "case_id",
    activity: str = "activity",
    time: str = "ts",
    tie_break: Sequence[str] = ("step_id",),
    workflow: str | None = "pathway",
    cohort: str | None = None,
) -> DataFrame:
    """Discover three Petri nets from a generic event log and compare their fitness and precision.

    Reads the `care_steps` table in `data_dir`, or the 'parquet' or 'csv' log at `log_path`. The log needs case,
    activity and timestamp columns. If `workflow` is set, each value of that column is mined separately. `cohort` is
    an optional SQL predicate that selects cases with at least one matching event. Writes `transitions`, `places`
    with their markings, `process_trees` and `comparison`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "plain-log-study")
    log_path = resolve_log_path(spark, data_dir, log_path, "care_steps")
    events = (
        read_event_log(spark, log_path)
        if log_format == "csv"
        else spark.read.load(log_path, log_format)
    )
    group_cols = [workflow] if workflow else []
    log = as_event_log(
        events, [*group_cols, case], activity, time, list(filter(None, tie_break))
    )
    if cohort:
        log = select_cases(log, log.events.where(cohort).select(*log.case).distinct())
    log = materialize_trace_chunks(log)

    transitions, trees = run_all_miners(log, group_cols)
    transitions = write_stage(transitions, output_dir, "transitions")
    place_name = explode(concat("inputs", "outputs", lit([SOURCE, SINK])))
    markings = {
        "initial": (col("place") == SOURCE).cast("int"),
        "final": (col("place") == SINK).cast("int"),
    }
    places = (
        transitions.select(*group_cols, "net", place_name.alias("place"))
        .distinct()
        .withColumns(markings)
    )

    nets = collect_nets(transitions, group_cols)
    net_key = [*group_cols, "net"]
    transition_json_sql = "regexp_replace(to_json(array(label)), '.$', ',') || to_json(inputs) || ',' || to_json(outputs) || ']'"
    sorted_transitions_sql = f"sort_array(collect_list(struct(transition_id, {transition_json_sql} AS text))).text"
    reports = [
        compare_models(log, nets, group_cols),
        precision(log, nets, group_cols),
        transitions.groupBy(*net_key).agg(
            expr(f"'[' || array_join({sorted_transitions_sql}, ',') || ']' AS wiring")
        ),
        tree_to_json(trees, group_cols)
        .where("n_activities > 0")
        .withColumn("net", lit("inductive")),
    ]
    result_cols = [
        "tree",
        "replay_fitness",
        "alignment_fitness",
        "failed_traces",
        "precision",
    ]
    comparison = merge_reports(reports, net_key).select(
        *group_cols,
        col("net").alias("miner"),
        "num_traces",
        "n_events",
        col("wiring").alias("net"),
        *result_cols,
    )
    write_tasks = {
        "places": lambda: write_stage(places, output_dir, "places"),
        "process_trees": lambda: write_stage(trees, output_dir, "process_trees"),
        "comparison": lambda: write_stage(comparison, output_dir, "comparison"),
    }
    return run_concurrently(write_tasks)["comparison"]


def run_study_from_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    event_budget: int | None = None,
) -> DataFrame:
    """Build the clean log from the six source tables, run the cohort and mining studies, and report by zone.

    The three jobs write to the `log`, `cohorts` and `mining` subdirectories; `statistics` is also written to `log`.
    If `event_budget` is set, both studies run on a sample of the stays. A stay triaged twice is assigned its most
    severe acuity.
    """
    output_dir = resolve_output_dir(spark, output_dir, "study")
    clean = build_clean_event_log(spark, data_dir, f"{output_dir}/log", source_format)
    events_with_ids, n_buckets = _assign_event_ids(clean)
    with bucketed_stage(
        events_with_ids, f"{output_dir}/log", "numbered_log", "stay_id", n_buckets
    ) as log_table:
        return _run_zone_study(spark, log_table, output_dir, event_budget)


def _assign_event_ids(clean: DataFrame) -> tuple[DataFrame, int | None]:
    """Add the `event_id` that the studies use to break timestamp ties and select a stay's first triage.

    Returns the log, partitioned by stay, and its partition count. If any stay is too large for a single partition,
    the log is not partitioned by stay and the count is None.
    """
    tie_breakers = {
        "_rank": array_position(lit(list(ACTIVITIES)), col("activity")),
        "_row": xxhash64(*clean.columns),
    }
    tie_breakers["_acuity"] = when(col("activity") == TRIAGE, col("acuity"))
    sort_cols = ["_rank", "_acuity", "timestamps", "_row"]
    stay_sizes = materialize(clean.groupBy(*STAY_KEY).count())
    skewed_keys = skewed_keys_from_counts(stay_sizes, STAY_KEY)
    if skewed_keys:
        with_sort_keys = clean.withColumns(tie_breakers)
        numbered = Ordering(with_sort_keys, [], [*STAY_KEY, *sort_cols]).scan(
            with_sort_keys, event_id=position()
        )
        return numbered.select("event_id", *clean.columns), None
    n_partitions = required_partition_count(
        clean.sparkSession, skewed_keys.n_rows
    ) or target_task_count(clean.sparkSession)
    cumulative_sizes = Ordering(stay_sizes, [], STAY_KEY).scan(
        stay_sizes, _end=running_sum(col("count"))
    )
    offsets = cumulative_sizes.selectExpr(
        *STAY_KEY, "_end - count AS _offset"
    ).repartition(n_partitions, *STAY_KEY)
    with_sort_keys = clean.repartition(n_partitions, *STAY_KEY).withColumns(
        tie_breakers
    )
    numbered = (
        Ordering(with_sort_keys, STAY_KEY, sort_cols, skewed_keys)
        .scan(with_sort_keys, _position=position())
        .join(offsets.hint("merge"), STAY_KEY)
    )
    return (
        numbered.selectExpr("_offset + _position AS event_id", *clean.columns),
        n_partitions,
    )


def _run_zone_study(
    spark: SparkSession, log_table: str, output_dir: str, event_budget: int | None
) -> DataFrame:
    log_dir, cohort_dir, mining_dir = (
        f"{output_dir}/{name}" for name in ("log", "cohorts", "mining")
    )
    log = as_stay_log(spark.table(log_table))
    stay_sizes = statistics.case_sizes(log)
    log_stats = [
        statistics.events_per_case_stats(stay_sizes),
        statistics.case_duration_stats(stay_sizes),
    ]
    log_stats = merge_reports([statistics.log_summary(log), *log_stats], [])

    study_kwargs = {
        "log_path": f"{log_dir}/numbered_log",
        "log_table": log_table,
        "event_budget": event_budget,
    }
    tasks = {
        "statistics": lambda: write_stage(log_stats, log_dir, "statistics"),
        "cohorts": lambda: run_cohort_study(
            spark, output_dir=cohort_dir, **study_kwargs
        ),
        "mining": lambda: run_mining_study(
            spark, output_dir=mining_dir, **study_kwargs
        ),
    }
    write_stage(run_concurrently(tasks)["mining"], mining_dir, "scores")
    stay_crowding = read_stage(spark, cohort_dir, "crowded_stays")
    nets = {miner: load_net(spark, f"{mining_dir}/{miner}") for miner in MINERS}
    replay_results = guided_replay(select_cases(log, stay_crowding), nets)
    fitness = (
        replay_results.groupBy("stay_id")
        .pivot("net", list(MINERS))
        .agg(F.max("fitness"))
    )
    stays = stay_crowding.join(stay_sizes, "stay_id").join(fitness, "stay_id")
    report = stays.groupBy("zone").agg(
        count("*").alias("n_cases"),
        F.sum("n_events").alias("n_events"),
        count_if("crowded_flag").alias("n_crowded"),
        F.max("threshold").alias("threshold"),
        *[avg(miner).alias(f"{miner}_fitness") for miner in MINERS],
    )
    return write_stage(report, output_dir, "zones")
