"""Tabular representation of Petri nets.

The initial marking is one token on 'source' and the final marking is one token on 'sink'. Mined and hand-written
models have one row per transition; a null label marks a silent transition. A net is persisted as three tables:
places, transitions and arcs.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit

from caseweave.concurrency import run_concurrently
from caseweave.sources.tables import read_stage, create_small_df, write_stage

SOURCE = "source"
SINK = "sink"

TRANSITION_SCHEMA = (
    "transition_id long, label string, inputs array<string>, outputs array<string>"
)
STORED_SCHEMAS = {
    "places": "place string, initial int, final int",
    "transitions": "transition_id long, label string",
    "arcs": "place string, transition_id long, direction string",
}


class Transition(NamedTuple):
    """A transition that consumes one token from each input place and produces one on each output place."""

    transition_id: int
    label: str | None
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]


@dataclass(frozen=True)
class PetriNet:
    """A Petri net, with its transitions sorted by ID."""

    transitions: tuple[Transition, ...]

    @property
    def places(self) -> list[str]:
        """'source' and 'sink', followed by all other places referenced by a transition, in sorted order."""
        referenced = {
            place
            for transition in self.transitions
            for place in transition.inputs + transition.outputs
        }
        return [SOURCE, SINK, *sorted(referenced - {SOURCE, SINK})]

    @property
    def labels(self) -> list[str]:
        """The distinct labels of the visible transitions."""
        return sorted({transition.label for transition in self.transitions} - {None})

    @property
    def is_plain(self) -> bool:
        """Whether the net has no silent transitions or duplicate labels, so a label determines which one fires."""
        return len(self.labels) == len(self.transitions)


def collect_nets(transitions: DataFrame, by: Sequence[str] = ()) -> dict:
    """Collect a transition table into nets keyed by the `net` column, dropping null and duplicate places.

    If `by` lists the grouping columns that identify a process, each key is a tuple of their values and the net name.
    """
    by_net = defaultdict(list)
    for *key, transition_id, label, inputs, outputs in transitions.select(
        *by, "net", *Transition._fields
    ).collect():
        sides = [tuple(sorted(set(side) - {None})) for side in (inputs, outputs)]
        by_net[tuple(key) if by else key[0]].append(
            Transition(transition_id, label, *sides)
        )
    return {
        key: PetriNet(tuple(sorted(by_net[key], key=lambda t: t.transition_id)))
        for key in sorted(by_net)
    }


def collect_net(transitions: DataFrame) -> PetriNet:
    """Collect a miner's transition table into a single net."""
    return collect_nets(transitions.withColumn("net", lit(""))).get("", PetriNet(()))


def save_net(spark: SparkSession, net: PetriNet, folder: str) -> None:
    """Write a net to `folder` as the tables `places` (with the initial and final markings), `transitions` and `arcs`."""
    rows = {
        "places": [
            (place, int(place == SOURCE), int(place == SINK)) for place in net.places
        ],
        "transitions": [
            (transition.transition_id, transition.label)
            for transition in net.transitions
        ],
        "arcs": [
            (place, transition.transition_id, direction)
            for transition in net.transitions
            for direction, places in (
                ("input", transition.inputs),
                ("output", transition.outputs),
            )
            for place in places
        ],
    }
    tables = {
        name: create_small_df(spark, rows[name], schema).coalesce(1)
        for name, schema in STORED_SCHEMAS.items()
    }
    run_concurrently(
        {
            name: partial(write_stage, table, folder, name)
            for name, table in tables.items()
        }
    )


def _read_net_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_stage(spark, folder, name, schema)
        for name, schema in STORED_SCHEMAS.items()
    ]


def load_net(spark: SparkSession, folder: str) -> PetriNet:
    """Load a net written by `save_net`."""
    _, transitions, arcs = _read_net_tables(spark, folder)
    place_aggs = [
        expr(f"collect_list(place) FILTER (WHERE direction = '{side}') AS {side}s")
        for side in ("input", "output")
    ]
    combined = transitions.unionByName(arcs, allowMissingColumns=True)
    return collect_net(
        combined.groupBy("transition_id").agg(
            F.max("label").alias("label"), *place_aggs
        )
    )


def describe_stored_net(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten a stored net into one table for graph tools, with one row per 'place', 'transition' and 'arc'."""
    places, transitions, arcs = _read_net_tables(spark, folder)
    transition_name = "concat('t', transition_id)"
    nodes = transitions.selectExpr(
        "'transition' AS element", f"{transition_name} AS name", "label"
    ).unionByName(
        places.selectExpr(
            "'place' AS element",
            "place AS name",
            "initial AS initial_tokens",
            "final AS final_tokens",
        ),
        allowMissingColumns=True,
    )
    edges = arcs.selectExpr(
        "'arc' AS element",
        f"IF(direction = 'input', place, {transition_name}) AS src",
        f"IF(direction = 'input', {transition_name}, place) AS dst",
    )
    return nodes.unionByName(
        edges.withColumn("name", concat_ws(" -> ", "src", "dst")),
        allowMissingColumns=True,
    )
