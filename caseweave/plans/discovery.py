"""Process discovery jobs, and a study that compares the alpha, heuristics and inductive miners."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, count_distinct, to_json

from caseweave.concurrency import run_concurrently
from caseweave.mining import alpha, heuristics
from caseweave.mining.alignment import compare_models
from caseweave.mining.inductive import discover_inductive
from caseweave.mining.nets import collect_net, describe_stored_net, load_net, save_net
from caseweave.mining.trees import tree_to_json, tree_to_net
from caseweave.operators.event_log import EventLog, as_event_log
from caseweave.operators.process_map import edge_counts
from caseweave.operators.reports import union_all
from caseweave.operators.skew import repartition_small_scan
from caseweave.operators.stays import filter_triaged, sample_to_budget
from caseweave.operators.traces import trace_pieces, materialize_trace_chunks
from caseweave.plans.inputs import (
    BY_PATHWAY,
    resolve_log_path,
    read_pathway_log,
    read_stay_log,
)
from caseweave.sources.csv import read_exported_log
from caseweave.sources.schemas import require_columns
from caseweave.sources.staged_run import StagedRun
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.sources.tables import write_stage


def _mine_and_store_alpha(edges: DataFrame, folder: str) -> None:
    save_net(edges.sparkSession, collect_net(alpha.build_alpha_net(edges)), folder)


def _mine_and_store_heuristics(
    log: EventLog,
    edges: DataFrame,
    folder: str,
    dependency: float = heuristics.DEPENDENCY_THRESHOLD,
    binding_share: float = heuristics.MIN_BINDING_SHARE,
) -> None:
    scored_edges = heuristics.score_edges(edges)
    write_stage(
        heuristics.build_dependency_graph(scored_edges, dependency=dependency),
        folder,
        "dependency_graph",
    )
    net = collect_net(
        heuristics.build_heuristics_net(
            log, scored_edges, (), dependency, binding_share
        )
    )
    save_net(edges.sparkSession, net, folder)


def _store_inductive(log: EventLog, folder: str) -> DataFrame:
    tree = write_stage(discover_inductive(log), folder, "process_tree")
    save_net(tree.sparkSession, collect_net(tree_to_net(tree)), folder)
    return tree


def _places_as_text(places: DataFrame) -> DataFrame:
    return places.withColumns(
        {column: array_join(column, ",") for column in ("inputs", "outputs")}
    )


def discover_alpha_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine and save the alpha net of the triaged stays, and return its places."""
    edges = materialize(edge_counts(filter_triaged(read_stay_log(spark, data_dir))))
    _mine_and_store_alpha(edges, resolve_output_dir(spark, output_dir, "alpha-net"))
    return _places_as_text(alpha.find_alpha_places(edges))


def discover_alpha_per_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the alpha net places of every pathway in a single run."""
    return _places_as_text(
        alpha.find_alpha_places(
            edge_counts(read_pathway_log(spark, data_dir), BY_PATHWAY), BY_PATHWAY
        )
    )


def footprint_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair of activities in a pathway as causal, parallel or unrelated."""
    return alpha.compute_footprint(read_pathway_log(spark, data_dir), BY_PATHWAY)


def discover_heuristics_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the heuristics miner's dependency graph for the triaged stays."""
    graph = heuristics.build_heuristics_graph(
        filter_triaged(read_stay_log(spark, data_dir))
    )
    return write_stage(
        graph,
        resolve_output_dir(spark, output_dir, "heuristics-graph"),
        "dependency_graph",
    )


def heuristics_splits_and_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the splits and joins in each pathway's dependency graph as parallel (AND) or exclusive (XOR)."""
    return heuristics.classify_splits_and_joins(
        read_pathway_log(spark, data_dir), BY_PATHWAY
    )


def discover_heuristics_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dependency: float = heuristics.DEPENDENCY_THRESHOLD,
    binding_share: float = heuristics.MIN_BINDING_SHARE,
) -> DataFrame:
    """Mine and save the heuristics net of the triaged stays, and return its marked places, transitions and arcs."""
    output_dir = resolve_output_dir(spark, output_dir, "heuristics-net")
    log = materialize_trace_chunks(filter_triaged(read_stay_log(spark, data_dir)))
    _mine_and_store_heuristics(
        log, materialize(edge_counts(log)), output_dir, dependency, binding_share
    )
    return describe_stored_net(spark, output_dir)


def discover_heuristics_per_pathway(
    spark: SparkSession,
    data_dir: str,
    dependency: float = heuristics.DEPENDENCY_THRESHOLD,
    binding_share: float = heuristics.MIN_BINDING_SHARE,
) -> DataFrame:
    """Mine a heuristics net per pathway and return one row per transition, with its places as JSON arrays.

    `status` is 'no_run' for a net that cannot reach its final marking.
    """
    log = read_pathway_log(spark, data_dir)
    transitions = heuristics.discover_heuristics(
        log, BY_PATHWAY, dependency, binding_share
    )
    return transitions.withColumns(
        {column: to_json(column) for column in ("inputs", "outputs")}
    )


def discover_inductive_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine a process tree that fits every stay, triaged or not, and save it along with its Petri net.

    Returns the net's marked places, transitions and arcs, plus the tree's operator and leaf nodes with their parent
    in `src`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "inductive-model")
    tree_nodes = _store_inductive(
        read_stay_log(spark, data_dir), output_dir
    ).selectExpr(
        "IF(operator IS NULL, 'tree_leaf', 'tree_operator') AS element",
        "node AS name",
        "coalesce(operator, label) AS label",
        "parent AS src",
    )
    return describe_stored_net(spark, output_dir).unionByName(
        tree_nodes, allowMissingColumns=True
    )


def discover_inductive_per_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a process tree per pathway that fits all of its traces, and return the trees as JSON."""
    log = read_pathway_log(spark, data_dir)
    case_counts = log.events.groupBy(*BY_PATHWAY).agg(
        count_distinct("case_id").alias("n_cases")
    )
    return case_counts.join(
        tree_to_json(discover_inductive(log, BY_PATHWAY), BY_PATHWAY), BY_PATHWAY
    )


def _mine_and_score(
    run: StagedRun, log: EventLog, miner: str, store_model: Callable[[str], object]
) -> DataFrame:
    model_dir = f"{run.output_dir}/{miner}"
    run.stage(miner, partial(store_model, model_dir))
    return run.table(
        f"{miner}/scores",
        lambda: compare_models(log, {miner: load_net(run.spark, model_dir)}),
    )


def run_mining_study(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    log_path: str | None = None,
    log_format: str = "parquet",
    case: str = "stay_id",
    activity: str = "activity",
    time: str = "timestamps",
    triaged_only: bool = True,
    event_budget: int | None = None,
    log_table: str | None = None,
) -> DataFrame:
    """Mine alpha, heuristics and inductive nets of the triaged stays, and score each by token replay and alignments.

    Reads the `eventlog` table in `data_dir`, or the 'parquet' or 'csv' log at `log_path`. Each miner writes its net,
    its graph or tree, and its `scores` to its own directory. An interrupted run resumes with only the unfinished
    mining and scoring stages. If `triaged_only` is False, all cases are included and no acuity column is required.
    Set `event_budget` to mine a sample of the stays. `log_table` names a catalog table backed by the log's files;
    if it is bucketed by case, the log is not shuffled.
    """
    output_dir = resolve_output_dir(spark, output_dir, "mining-study")
    log_path = resolve_log_path(spark, data_dir, log_path)
    source_df = (
        spark.table(log_table)
        if log_table
        else read_exported_log(spark, log_path, log_format)
    )
    require_columns(
        source_df,
        [case, activity, time, *["acuity"] * triaged_only],
        "The log of a mining study",
    )
    sampled_log = sample_to_budget(
        as_event_log(source_df, case, activity, time, "event_id"), event_budget
    )
    study_log = filter_triaged(sampled_log) if triaged_only else sampled_log
    settings = {
        "roles": (case, activity, time),
        "triaged_only": triaged_only,
        "budget": event_budget,
    }
    # Traces that an interrupted run split into chunks must not be treated as whole traces on resume.
    with StagedRun(
        spark,
        output_dir,
        [log_path],
        cuts_traces=bool(study_log.ordering.heavy),
        **settings,
    ) as run:
        # Building the traces reuses the shuffle from the cohort join, and no later stage reads the raw events.
        log = study_log.with_pieces(
            repartition_small_scan(
                run.table("traces", partial(trace_pieces, study_log))
            )
        )
        edges = run.table("edges", partial(edge_counts, log))
        miners = {
            "alpha": partial(_mine_and_store_alpha, edges),
            "heuristics": partial(_mine_and_store_heuristics, log, edges),
            "inductive": partial(_store_inductive, log),
        }
        scores = run_concurrently(
            {
                name: partial(_mine_and_score, run, log, name, miners[name])
                for name in miners
            }
        )
    return union_all(scores.values()).withColumnRenamed("net", "miner")
