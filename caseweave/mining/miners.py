"""Run the alpha, heuristics and inductive miners together, for any number of processes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from caseweave.concurrency import run_concurrently
from caseweave.mining.alpha import build_alpha_net
from caseweave.mining.heuristics import build_heuristics_net, score_edges
from caseweave.mining.inductive import discover_inductive
from caseweave.mining.trees import tree_to_net
from caseweave.operators.event_log import EventLog
from caseweave.operators.process_map import edge_counts
from caseweave.operators.reports import union_all
from caseweave.sources.storage import materialize

MINERS = ("alpha", "heuristics", "inductive")


def run_all_miners(
    log: EventLog, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the transitions of every process's nets, with the miner name in `net`, and the inductive miner's trees."""

    def run_edge_based_miners() -> dict[str, DataFrame]:
        edges = materialize(edge_counts(log, by))
        heuristics_net = materialize(
            build_heuristics_net(log, score_edges(edges, by), by)
        )
        return {"alpha": build_alpha_net(edges, by), "heuristics": heuristics_net}

    results = run_concurrently(
        {
            "nets": run_edge_based_miners,
            "trees": lambda: materialize(discover_inductive(log, by)),
        }
    )
    nets = results["nets"] | {"inductive": tree_to_net(results["trees"], by)}
    return (
        union_all(net.withColumn("net", lit(name)) for name, net in nets.items()).drop(
            "status"
        ),
        results["trees"],
    )
