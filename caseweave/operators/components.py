"""Connected components of a graph whose nodes are 64-bit ids."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, min_by, xxhash64

from caseweave.operators.skew import find_skewed_keys, fits_broadcast, salted_join
from caseweave.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` where `a != b` with a `component`, the id of one of its members.

    Uses randomized contraction. In each iteration, every node points to the lowest-hash node it is connected to
    within any batch of edges, so the candidates include all its neighbours. Contracting along these pointers shrinks
    any graph, even a long chain, by at least a constant factor on average (Boegeholz, Brand and Todor, 2020). One
    round of pointer jumping costs one join on the nodes and saves about half of the iterations, which repeat until
    no edges remain.
    """
    contractions = []
    edges = materialize(edges.select("a", "b").where("a != b"))
    for seed in count():
        ranked_edges = edges.select(
            "a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b")
        )
        candidates = ranked_edges.mapInArrow(
            _find_local_components, "node long, other long, rank long"
        )
        pointers = materialize(
            candidates.groupBy("node").agg(min_by("other", "rank").alias("component"))
        )
        # Relabelling preserves table size, so this check also covers the mapping and final labels of these nodes.
        can_broadcast = fits_broadcast(pointers)
        mapping = materialize(
            relabel_nodes(pointers, ["component"], pointers, can_broadcast)
        )
        contractions.append((mapping, can_broadcast))
        contracted_edges = relabel_nodes(
            edges, ["a", "b"], mapping, can_broadcast
        ).where("a != b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if not edges.count():
            break

    labels, can_broadcast = contractions.pop()
    for mapping, can_broadcast_mapping in reversed(contractions):
        labels = relabel_nodes(mapping, ["component"], labels, can_broadcast)
        can_broadcast = can_broadcast_mapping
    return materialize(labels) if contractions else labels


def relabel_nodes(
    df: DataFrame,
    columns: Sequence[str],
    labels: DataFrame,
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Replace the node ids in `columns` with their `component`. Nodes without a label keep their id.

    Pass `can_broadcast` to skip the size check when it is already known whether the labels can be broadcast.
    """
    can_broadcast = fits_broadcast(labels) if can_broadcast is None else can_broadcast
    result = df
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("component").alias("_label")
        )
        if can_broadcast:
            joined = result.join(broadcast(lookup), column, "left")
        else:
            joined = salted_join(
                result,
                lookup,
                [column],
                "left",
                find_skewed_keys(df, [column]),
                df.columns,
            )
        result = joined.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return result


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within its batch of ranked edges."""
    for batch in batches:
        a, b, rank_a, rank_b = (column.to_numpy() for column in batch.columns)
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, len(a))
        roots = np.arange(len(nodes))
        while ((root_pairs := roots[endpoints])[0] != root_pairs[1]).any():
            np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        yield pa.record_batch(
            {"node": nodes, "other": nodes[roots], "rank": ranks[roots]}
        )
