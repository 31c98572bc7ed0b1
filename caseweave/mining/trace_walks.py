"""Walk every trace of an event log through Petri nets on the executors.

Spark sorts the traces and distributes them across tasks. Each task tries the cheapest mode first and retries only
the traces that fail, so a trace that fits or nearly fits visits few markings even in a very large state space.

A trace that is split into segments (the `piece` column) is still walked exactly and in parallel. Each segment
computes its weights from the states in which earlier segments may end. A fold over the case then selects the
boundary states or requests more entry states. Finally, the segments are walked like whole traces.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from caseweave.mining import walks
from caseweave.mining.markings import diagnose_net
from caseweave.mining.step_tables import WalkMode, StepTable
from caseweave.operators.event_log import EventLog
from caseweave.operators.reports import union_all
from caseweave.operators.skew import target_task_count
from caseweave.operators.traces import (
    IS_SINGLE_CHUNK,
    trace_pieces,
    materialize_trace_chunks,
)
from caseweave.sources.storage import materialize

ALIGNMENT_MODES = (WalkMode("fit"), WalkMode("align", max_cost=2), WalkMode("align"))


class WalkReport(NamedTuple):
    """A function that extracts output columns from each walk, and the DDL schema of those columns."""

    read: Callable[[StepTable, walks.SegmentBatch, np.ndarray], dict]
    schema: str


class _NetRegistry:
    """Nets keyed by process and name. Each task gets its own copy and caches step tables in it on demand."""

    def __init__(self, nets: dict, by: Sequence[str], purpose: str, by_activity: bool):
        self.by = list(by)
        self._purpose = purpose
        self._by_activity = by_activity
        self._nets = {key if by else (key,): net for key, net in nets.items()}
        self.of_process = defaultdict(list)
        for key in self._nets:
            self.of_process[key[:-1]].append(key)
        self._plans, self._tables = {}, {}

    def plan(self, key: tuple) -> tuple[str | None, Sequence[WalkMode]]:
        """Return a net's status and the modes to try, in order. The last mode always succeeds."""
        if key not in self._plans:
            net = self._nets[key]
            status, has_unbounded_sink = (
                (None, False) if self._purpose == "follow" else diagnose_net(net)
            )
            if self._purpose == "follow":
                modes = [WalkMode("prefix")]
            elif self._purpose == "align":
                modes = (
                    ALIGNMENT_MODES
                    if status == "aligned" and not has_unbounded_sink
                    else []
                )
            elif status == "aligned":
                modes = ALIGNMENT_MODES
            else:
                modes = (
                    [WalkMode("forced")]
                    if net.is_plain
                    else [WalkMode("fit"), WalkMode("greedy")]
                )
            self._plans[key] = status, modes
        return self._plans[key]

    def table(self, key: tuple, mode: str) -> StepTable:
        if (key, mode) not in self._tables:
            self._tables[key, mode] = StepTable(
                self._nets[key], mode, self._by_activity
            )
        return self._tables[key, mode]

    def assignments(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[tuple, Sequence[WalkMode], pa.RecordBatch]]:
        """Yield (net key, modes, rows), using the rows' `net` and `mode` if present, else each net of their process."""
        assignment_columns = ["net", "mode"] if "mode" in batch.column_names else []
        groups = defaultdict(list)
        for index, *values in zip(
            range(len(batch)),
            *[batch[name].to_pylist() for name in [*self.by, *assignment_columns]],
        ):
            groups[tuple(values)].append(index)
        for values, indices in groups.items():
            rows = batch.take(indices)
            if assignment_columns:
                yield values[:-1], [WalkMode(values[-1])], rows
            else:
                yield from (
                    (key, self.plan(key)[1], rows) for key in self.of_process[values]
                )


def walk_traces(
    log: EventLog,
    nets: dict,
    purpose: str,
    reports: Sequence[WalkReport],
    by: Sequence[str] = (),
    by_activity: bool = False,
    combine: Callable[
        [DataFrame, list[str]], DataFrame
    ] = lambda segments, case: segments,
) -> DataFrame:
    """Return the report columns, the net's `status` and, if that is 'aligned', its `shortest_run` per `net` and case.

    With `purpose` 'align', nets that are unbounded or have no run are skipped. 'replay' walks them on a best-effort
    basis, and 'follow' uses 'prefix' mode. A split trace produces one row per `piece`, with a `digest` that hashes
    the segment's index and activities. `combine` may merge these rows.
    """
    models = _NetRegistry(nets, by, purpose, by_activity)
    log = materialize_trace_chunks(log) if log.ordering.heavy else log
    segments = trace_pieces(log).select(*log.case, "piece", "is_last", "activities")
    result_ddl = ", ".join(
        [
            "net string, status string, shortest_run long",
            *[report.schema for report in reports],
        ]
    )

    def run_walks(df: DataFrame, kept: list[str]) -> DataFrame:
        return df.mapInArrow(
            partial(_walk_segments, models, reports, kept),
            _build_output_schema(df, kept, result_ddl),
        )

    if not log.ordering.heavy:
        return run_walks(segments, log.case)
    split_df = segments.where(f"NOT ({IS_SINGLE_CHUNK})")
    resolved_df = _repartition_segments(
        split_df.join(
            _resolve_boundary_states(split_df, log.case, models), [*log.case, "piece"]
        ),
        log.case,
    )
    segment_results = run_walks(
        resolved_df.withColumn("digest", xxhash64("piece", "activities")),
        [*log.case, "piece", "digest"],
    )
    return run_walks(segments.where(IS_SINGLE_CHUNK), log.case).unionByName(
        combine(segment_results, log.case), allowMissingColumns=True
    )


def _build_output_schema(df: DataFrame, kept: list[str], extra_ddl: str) -> StructType:
    return StructType(
        [*df.select(*kept).schema.toNullable(), *StructType.fromDDL(extra_ddl)]
    )


def _repartition_segments(segments: DataFrame, case: list[str]) -> DataFrame:
    """Repartition to an explicit count. The rows are few but CPU-heavy, so sizing by bytes would leave cores idle."""
    return segments.repartition(
        target_task_count(segments.sparkSession), *case, "piece"
    )


def _walk_segments(
    models: _NetRegistry,
    reports: Sequence[WalkReport],
    kept: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def parse_states(table: StepTable, rows: pa.RecordBatch, column: str) -> np.ndarray:
        if column not in rows.column_names:
            return np.zeros(len(rows), np.int64)
        return np.array(
            [table.state_named(state) for state in rows[column].to_pylist()]
        )

    for key, modes, rows in (
        assignment for batch in batches for assignment in models.assignments(batch)
    ):
        for mode in modes:
            table, events = models.table(key, mode.name), walks.SegmentBatch(rows)
            boundary_states = parse_states(table, rows, "entry"), parse_states(
                table, rows, "exit"
            )
            step_indices = walks.find_min_cost_walk(
                table, events, *boundary_states, mode.max_cost
            )
            succeeded = step_indices[events.offsets[:-1]] >= 0
            completed, rows = rows.filter(succeeded), rows.filter(~succeeded)
            if len(completed):
                status = models.plan(key)[0]
                events = walks.SegmentBatch(completed)
                shortest_run = (
                    models.table(key, "align").shortest_run()
                    if status == "aligned"
                    else None
                )
                net_metadata = {
                    "net": key[-1],
                    "status": pa.scalar(status, pa.string()),
                }
                net_metadata["shortest_run"] = pa.scalar(shortest_run, pa.int64())
                columns = {name: completed[name] for name in kept}
                columns |= {
                    name: pa.repeat(value, len(completed))
                    for name, value in net_metadata.items()
                }
                for report in reports:
                    columns |= report.read(
                        table, events, step_indices[step_indices >= 0]
                    )
                yield pa.record_batch(columns)
            if not len(rows):
                break


def _resolve_boundary_states(
    segments: DataFrame, case: list[str], models: _NetRegistry
) -> DataFrame:
    """Return the `mode` and the `entry` and `exit` states of the case's optimal walk, per segment and `net`."""
    transfer_schema = _build_output_schema(
        segments,
        [*case, "piece"],
        "net string, mode string, entry string, exit string, weight array<long>",
    )
    state_schema = _build_output_schema(
        segments, [*case, "piece"], "net string, mode string, entry string, exit string"
    )
    walk_keys = [*case, "net", "mode"]
    pending = segments
    previous_transfers = []
    resolved = []
    while True:
        transfers = _repartition_segments(pending, case).mapInArrow(
            partial(_compute_transfer_weights, models, case), transfer_schema
        )
        all_transfers = materialize(union_all([transfers, *previous_transfers]))
        sorted_transfers = all_transfers.repartition(
            target_task_count(segments.sparkSession), *walk_keys
        ).sortWithinPartitions(*walk_keys, "piece")
        states = materialize(
            sorted_transfers.mapInArrow(
                partial(
                    _resolve_case_paths,
                    models,
                    walk_keys,
                    to_arrow_schema(state_schema),
                ),
                state_schema,
            )
        )
        resolved.append(states.where("exit IS NOT NULL"))
        missing_entries = states.where("exit IS NULL").select(
            *walk_keys, "entry", col("piece").alias("from_piece")
        )
        if not missing_entries.count():
            return union_all(resolved)
        previous_transfers = [
            all_transfers.join(missing_entries, walk_keys, "left_semi")
        ]
        # Long traces revisit the same states, so also evaluate each requested entry state on all later segments.
        pending = segments.join(missing_entries, case).where("piece >= from_piece")


def _compute_transfer_weights(
    models: _NetRegistry, case: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment, entry state and reachable exit state, with its weight.

    Each (segment, entry state) pair also gets a sentinel row with a null exit, which marks it as evaluated.
    """
    for key, modes, rows in (
        assignment for batch in batches for assignment in models.assignments(batch)
    ):
        if not modes:
            continue
        table = models.table(key, modes[0].name)
        entry_names = (
            rows["entry"] if "entry" in rows.column_names else pa.repeat("", len(rows))
        )
        entry_states = np.array(
            [table.state_named(name) for name in entry_names.to_pylist()]
        )
        ends = [
            end
            for _, pass_ends in walks.run_forward_pass(
                table, walks.SegmentBatch(rows), entry_states, np.inf
            )
            for end in pass_ends
        ]
        _, row_indices, exit_states, weights = map(np.concatenate, zip(*ends))
        row_indices = np.concatenate([row_indices, np.arange(len(rows))])
        columns = {name: rows[name].take(row_indices) for name in [*case, "piece"]}
        columns |= {
            "net": pa.repeat(key[-1], len(row_indices)),
            "mode": pa.repeat(table.mode, len(row_indices)),
        }
        columns["entry"] = entry_names.take(row_indices)
        columns["exit"] = pa.array(
            [*map(table.name_of, exit_states), *[None] * len(rows)], pa.string()
        )
        columns["weight"] = walks.matrix_to_list_array(
            np.pad(weights, [(0, len(rows)), (0, 0)])
        )
        yield pa.record_batch(columns)


def _resolve_case_paths(
    models: _NetRegistry,
    walk: list[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key_values, transfers in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*walk)
    ):
        key_fields = dict(zip(walk, key_values))
        fallback_mode = models.plan(
            tuple(key_fields[name] for name in [*models.by, "net"])
        )[1][-1]
        states = _find_min_weight_path(transfers) or [
            {"mode": fallback_mode.name, "piece": 0, "entry": ""}
        ]
        yield pa.RecordBatch.from_pylist(
            [key_fields | state for state in states], schema
        )


def _find_min_weight_path(transfers: Iterable[dict]) -> list[dict]:
    """Return each segment's entry and exit state on a minimum-weight walk.

    If a segment has entry states that have not been evaluated yet, return those instead. If no walk exists, return
    an empty list.
    """
    frontier, backpointers = {"": None}, []
    for segment_index, rows in groupby(transfers, itemgetter("piece")):
        missing_entries, best_by_exit = set(frontier), {}
        for row in rows:
            entry_state, exit_state, weight = row["entry"], row["exit"], row["weight"]
            missing_entries.discard(entry_state)
            if exit_state is not None and entry_state in frontier:
                candidate = (
                    list(map(add, frontier[entry_state], weight))
                    if segment_index
                    else weight
                ), entry_state
                best_by_exit[exit_state] = min(
                    candidate, best_by_exit.get(exit_state, candidate)
                )
        if missing_entries:
            return [
                {"piece": segment_index, "entry": entry_state}
                for entry_state in missing_entries
            ]
        frontier = {state: weight for state, (weight, _) in best_by_exit.items()}
        backpointers.append(
            {state: entry_state for state, (_, entry_state) in best_by_exit.items()}
        )
    path, exit_state = [], ""
    for segment_index in reversed(range(len(backpointers) if frontier else 0)):
        path.append(
            {
                "piece": segment_index,
                "entry": backpointers[segment_index][exit_state],
                "exit": exit_state,
            }
        )
        exit_state = path[-1]["entry"]
    return path
