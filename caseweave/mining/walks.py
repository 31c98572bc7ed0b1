"""Minimum-cost walks through a step table, vectorized over an Arrow batch of trace segments."""

import json
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseweave.mining.nets import SINK, SOURCE, Transition
from caseweave.mining.step_tables import Step, StepTable

SKIP_SYMBOL = ">>"

# The forward pass stores a backpointer per state reached after each event. Above this limit, the batch is halved.
MAX_STORED_STATES = 4_000_000


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


class SegmentBatch:
    """A batch's events, dictionary-encoded as flat `codes` into `words`. The end of a trace is an extra event."""

    def __init__(self, batch: pa.RecordBatch):
        encoded = batch["activities"].flatten().dictionary_encode()
        is_last = batch["is_last"].to_numpy(zero_copy_only=False)
        n_events = pc.list_value_length(batch["activities"]).to_numpy()
        self.words = encoded.dictionary.to_pylist()
        self.codes = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_events)[is_last], len(self.words)
        )
        self.is_first = batch["piece"].to_numpy() == 0
        self.lengths = n_events.astype(np.int64) + is_last
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])

    def symbols(self, table: StepTable) -> np.ndarray:
        """Map each event to its symbol in the step table."""
        symbol_ids = {label: symbol for symbol, label in enumerate(table.labels)}
        return np.array(
            [
                *[symbol_ids.get(label, len(symbol_ids)) for label in self.words],
                len(symbol_ids) + 1,
            ]
        )[self.codes]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-event values within each segment."""
        return np.add.reduceat(values, self.offsets[:-1], dtype=np.int64)


def _argmin_by_key(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the index of each key's lexicographically smallest weight row, in ascending index order.

    Ties resolve to the first occurrence, regardless of what else is in the batch.
    """
    order = keys.argsort(kind="stable")
    for column in range(weights.shape[1] + 1):
        is_first = np.ones(len(order), bool)
        sorted_keys = keys[order]
        is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
        if column == weights.shape[1] or is_first.all():
            return np.sort(order[is_first])
        values = weights[order, column]
        order = order[
            values
            == np.minimum.reduceat(values, is_first.nonzero()[0])[is_first.cumsum() - 1]
        ]


def run_forward_pass(
    table: StepTable,
    pieces: SegmentBatch,
    entry_states: np.ndarray,
    max_cost: float,
    subset: np.ndarray | None = None,
) -> Iterator[tuple[list, list]]:
    """Advance all segments event by event from their entry states, keeping the minimum-weight path to each state.

    For each group of segments processed together, yields two lists indexed by event position: the backpointers
    (parent path, step) of every path, and the (path, segment, state, weight) of the paths that end there.
    """
    subset = np.arange(len(entry_states)) if subset is None else subset
    symbols = pieces.symbols(table)
    backpointers = []
    endpoints = []
    n_stored = 0
    paths = np.arange(len(subset))
    segment_ids = subset
    states = entry_states[subset]
    weights = np.zeros((len(subset), table.weight.shape[1]), np.int64)
    while len(paths):
        first_step, n_options = table.options(
            states, symbols[pieces.offsets[segment_ids] + len(backpointers)]
        )
        if n_stored + n_options.sum() > MAX_STORED_STATES and len(subset) > 1:
            backpointers = endpoints = None
            for half in np.array_split(subset, 2):
                yield from run_forward_pass(table, pieces, entry_states, max_cost, half)
            return
        parents = np.arange(len(paths)).repeat(n_options)
        steps = _ranges(first_step, n_options)
        weights = weights.take(parents, axis=0) + table.weight.take(steps, axis=0)
        best = _argmin_by_key(segment_ids[parents] << 32 | table.target[steps], weights)
        best = best[weights[best, 0] <= max_cost]
        parents = parents[best]
        steps = steps[best]
        weights = weights.take(best, axis=0)
        backpointers.append((paths[parents], steps))
        n_stored += len(steps)
        segment_ids = segment_ids[parents]
        states = table.target[steps]
        is_finished = pieces.lengths[segment_ids] == len(backpointers)
        finished = is_finished.nonzero()[0]
        paths = (~is_finished).nonzero()[0]
        endpoints.append(
            (
                finished,
                segment_ids[finished],
                states[finished],
                weights.take(finished, axis=0),
            )
        )
        segment_ids = segment_ids[paths]
        states = states[paths]
        weights = weights.take(paths, axis=0)
    yield backpointers, endpoints


def find_min_cost_walk(
    table: StepTable,
    pieces: SegmentBatch,
    entry_states: np.ndarray,
    exit_states: np.ndarray,
    max_cost: float,
) -> np.ndarray:
    """Find a minimum-cost walk from each segment's entry state to its exit state.

    Returns each event's index into `table.steps`, or -1 if its segment has no such walk.
    """
    taken = np.full(pieces.offsets[-1], -1)
    for backpointers, endpoints in run_forward_pass(
        table, pieces, entry_states, max_cost
    ):
        paths = segment_ids = np.empty(0, np.int64)
        for position in reversed(range(len(backpointers))):
            (parents, steps), (finished, finished_ids, states, _) = (
                backpointers[position],
                endpoints[position],
            )
            if len(finished):
                at_exit = states == exit_states[finished_ids]
                paths = np.concatenate([paths, finished[at_exit]])
                segment_ids = np.concatenate([segment_ids, finished_ids[at_exit]])
            taken[pieces.offsets[segment_ids] + position] = steps[paths]
            paths = parents[paths]
    return taken


def move_counts(
    table: StepTable, pieces: SegmentBatch, taken: np.ndarray
) -> dict[str, np.ndarray]:
    """Count each segment's moves by kind. Model moves include silent moves."""
    step_counts = {
        "sync_moves": [step.kind == "sync" for step in table.steps],
        "log_moves": [step.kind == "log" for step in table.steps],
        "model_moves": [len(step.model_moves) for step in table.steps],
        "silent_moves": [
            sum(move.label is None for move in step.model_moves) for step in table.steps
        ],
    }
    return {
        name: pieces.sums(np.array(counts)[taken])
        for name, counts in step_counts.items()
    }


def moves_by_activity(
    table: StepTable, pieces: SegmentBatch, taken: np.ndarray
) -> dict[str, pa.Array]:
    """Count each segment's synchronous, log and visible model moves by activity, omitting activities with none."""
    activities = list(dict.fromkeys([*pieces.words, *table.labels]))
    key_offsets = np.arange(len(pieces.lengths)).repeat(pieces.lengths) * len(
        activities
    )
    kinds = np.array([("sync", "log", "end").index(step.kind) for step in table.steps])[
        taken
    ]
    model_codes = [
        [
            activities.index(move.label)
            for move in step.model_moves
            if move.label is not None
        ]
        for step in table.steps
    ]
    model_codes = pa.array(model_codes, pa.list_(pa.int64())).take(taken)
    model_keys = (
        key_offsets[model_codes.value_parent_indices().to_numpy()]
        + model_codes.flatten().to_numpy()
    )
    keys, group_ids = np.unique(
        np.concatenate([(key_offsets + pieces.codes)[kinds < 2], model_keys]),
        return_inverse=True,
    )
    kinds = np.concatenate([kinds[kinds < 2], np.full(len(model_keys), 2)])
    counts = [
        np.bincount(group_ids[kinds == kind], minlength=len(keys)) for kind in range(3)
    ]
    fields = ["activity", "sync_moves", "log_moves", "model_moves"]
    entries = pa.StructArray.from_arrays(
        [pa.array(activities).take(keys % len(activities)), *counts], fields
    )
    offsets = keys.searchsorted(np.arange(len(pieces.offsets)) * len(activities))
    return {"by_activity": pa.ListArray.from_arrays(offsets, entries)}


def histories(
    table: StepTable, pieces: SegmentBatch, taken: np.ndarray
) -> dict[str, pa.Array]:
    """List each segment's events whose prefix fits the model.

    Each entry holds the number of labels allowed after the prefix, and the event's own symbol if it is among them.
    A prefix is identified by two sums of hashes of the segment's earlier activities and their positions.
    """
    digests = b"".join(
        blake2b(label.encode(), digest_size=16).digest()
        for label in [*pieces.words, ""]
    )
    positions = _ranges(np.zeros_like(pieces.lengths), pieces.lengths)
    hashes = (
        np.frombuffer(digests, "<u8").reshape(-1, 2)[pieces.codes]
        + positions.astype(np.uint64)[:, None]
    )
    # Mix the bits with the SplitMix64 finalizer.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    prefix_sums = hashes.cumsum(axis=0) - hashes
    high, low = (
        (prefix_sums - prefix_sums[np.arange(len(prefix_sums)) - positions])
        .view(np.int64)
        .T
    )
    n_allowed, is_allowed = np.array(
        [(step.n_allowed, step.kind == "sync") for step in table.steps]
    )[taken].T
    columns = [
        high,
        low,
        n_allowed,
        pa.array(pieces.symbols(table), mask=is_allowed == 0),
    ]
    entries = pa.StructArray.from_arrays(
        columns, ["high", "low", "n_allowed", "symbol"]
    ).filter(n_allowed >= 0)
    return {
        "judged": pa.ListArray.from_arrays(
            np.concatenate([[0], pieces.sums(n_allowed >= 0).cumsum()]), entries
        )
    }


def move_texts(
    table: StepTable, pieces: SegmentBatch, taken: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize each segment's `moves` as JSON pairs of activity and transition id, each preceded by a comma."""

    def format_step(step: Step) -> str:
        pairs = [(SKIP_SYMBOL, move.transition_id) for move in step.model_moves]
        return _format_json_items(
            [*pairs, (step.transition.label, step.transition.transition_id)]
            if step.kind == "sync"
            else pairs
        )

    json_items = pa.array(
        [
            *map(format_step, table.steps),
            *[_format_json_items([(label, SKIP_SYMBOL)]) for label in pieces.words],
        ]
    )
    is_log_move = np.array([step.kind == "log" for step in table.steps])[taken]
    event_json = json_items.take(
        np.where(is_log_move, len(table.steps) + pieces.codes, taken)
    )
    return {
        "moves": pc.binary_join(
            pa.ListArray.from_arrays(pieces.offsets, event_json), ""
        )
    }


def _format_json_items(pairs: list[tuple]) -> str:
    return "".join(
        "," + json.dumps(pair, ensure_ascii=False, separators=(",", ":"))
        for pair in pairs
    )


def _get_fired_transitions(step: Step) -> list[Transition]:
    """Return the transitions that token replay fires for a step.

    The silent moves come first, followed by the event's transition or the removal of the final token.
    """
    last = Transition(0, None, (SINK,), ()) if step.kind == "end" else step.transition
    return [move for move in step.model_moves if move.label is None] + (
        [last] if last else []
    )


def _compute_place_effect(transitions: list[Transition], place: str) -> tuple[int, int]:
    delta = min_balance = 0
    for transition in transitions:
        min_balance = min(min_balance, delta - (place in transition.inputs))
        delta += (place in transition.outputs) - (place in transition.inputs)
    return delta, min_balance


def token_counts(
    table: StepTable, pieces: SegmentBatch, taken: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each segment's produced and consumed tokens, and the net change and minimum balance of each place."""
    fired = [_get_fired_transitions(step) for step in table.steps]
    starts = pieces.offsets[:-1]
    deltas, min_balances = [], []
    for place in table.net.places:
        delta, min_balance = np.array(
            [_compute_place_effect(transitions, place) for transitions in fired]
        ).T[:, taken]
        balance = np.cumsum(delta) - delta
        initial_tokens = pieces.is_first * (place == SOURCE)
        deltas.append(pieces.sums(delta) + initial_tokens)
        min_balances.append(
            np.minimum.reduceat(balance + min_balance, starts)
            - balance[starts]
            + initial_tokens
        )
    produced = np.array(
        [
            sum(len(transition.outputs) for transition in transitions)
            for transitions in fired
        ]
    )
    consumed = np.array(
        [
            sum(len(transition.inputs) for transition in transitions)
            for transitions in fired
        ]
    )
    return {
        "produced": pieces.sums(produced[taken]) + pieces.is_first,
        "consumed": pieces.sums(consumed[taken]),
        "unknown_events": pieces.sums(
            np.array([not transitions for transitions in fired])[taken]
        ),
        "changes": matrix_to_list_array(np.stack(deltas, axis=1)),
        "lows": matrix_to_list_array(np.stack(min_balances, axis=1)),
    }


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
