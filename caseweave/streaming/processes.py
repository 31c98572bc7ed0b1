"""Streaming process maps and conformance alerts. Each batch recomputes only the affected cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseweave.mining.nets import collect_nets
from caseweave.mining.replay import find_first_violations, filter_plain_nets
from caseweave.operators.process_map import IS_STEP, directly_follows
from caseweave.operators.stays import as_pathway_log, as_stay_log
from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.storage import resolve_output_dir
from caseweave.sources.tables import read_table
from caseweave.streaming.feeds import for_each_batch, read_feed
from caseweave.streaming.history import append_to_history

PROCESS_MAP_SCHEMA = "pathway string, src string, dst string, n long, n_cases long"
ALERT_SCHEMA = "net string, stay_id long, event_id long, activity string, position long"


def _signed_edge_counts(steps_df: DataFrame, sign: int) -> DataFrame:
    edges_df = directly_follows(as_pathway_log(steps_df), ["pathway"]).where(IS_STEP)
    return edges_df.selectExpr(
        "pathway", "src", "dst", f"{sign} * n AS n", f"{sign} * n_cases AS n_cases"
    )


def stream_process_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain directly-follows counts for each pathway, allowing for out-of-order steps.

    For each affected case, old edges are retracted and new ones added, so a late step splits the edge it falls within.
    """
    output_dir = resolve_output_dir(spark, output_dir, "live-process-map")
    edge_keys = ["pathway", "src", "dst"]
    process_map_table = KeyedTable(
        spark, f"{output_dir}/process_map", PROCESS_MAP_SCHEMA, edge_keys
    )

    def update_process_map(batch_df: DataFrame, batch_id: int) -> None:
        history_df, new_df = append_to_history(
            batch_df, batch_id, f"{output_dir}/steps", ["pathway", "case_id"]
        )
        deltas_df = _signed_edge_counts(history_df.unionByName(new_df), 1).union(
            _signed_edge_counts(history_df, -1)
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_cases")]
        updated_df = (
            process_map_table.read(before=batch_id)
            .union(deltas_df)
            .groupBy(*edge_keys)
            .agg(*sum_exprs)
        )
        process_map_table.write_snapshot(updated_df.where("n > 0"), batch_id)

    for_each_batch(
        read_feed(spark, data_dir, "care_steps", files_per_batch),
        output_dir,
        "process_map",
        update_process_map,
    )
    return process_map_table.read()


def stream_conformance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one alert per plain care net and stay, for the stay's first event that violates the net.

    A late event can update or retract an alert. An incomplete stay does not by itself trigger an alert.
    """
    output_dir = resolve_output_dir(spark, output_dir, "conformance-alerts")
    nets = filter_plain_nets(collect_nets(read_table(spark, data_dir, "care_nets")))
    alerts_table = KeyedTable(spark, f"{output_dir}/alerts", ALERT_SCHEMA, ["stay_id"])

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        history_df, new_df = append_to_history(
            batch_df, batch_id, f"{output_dir}/events", ["stay_id"]
        )
        violations_df = find_first_violations(
            as_stay_log(history_df.unionByName(new_df)), nets, "event_id"
        )
        alerts_table.replace(
            violations_df, batch_id, keys=new_df.select("stay_id").distinct()
        )

    events_df = as_stay_log(
        read_feed(spark, data_dir, "eventlog", files_per_batch)
    ).events
    for_each_batch(
        events_df.selectExpr("event_id", "stay_id", "activity", "ts AS timestamps"),
        output_dir,
        "alerts",
        update_alerts,
    )
    return alerts_table.read()
