"""The inductive miner: discovers a process tree that fits every trace, for any number of processes at once.

The sublogs of all open (unexpanded) tree nodes are stored in one DataFrame. A trace is encoded as one character per
activity, terminated by `TRACE_BOUNDARY`, so splitting a sublog takes two regex replacements: `breaks` splits the loop
`abrab|` into its body's traces `ab|ab|`, and `hidden` projects the parallel `bac|` onto the branch `ac|`. Each pass

1. summarizes every sublog as its distinct trigrams, repeated characters and characters that occur once in every trace,
2. expands the tree as far as that summary allows, and
3. rewrites the sublogs for the nodes that are still open.

A choice, sequence or loop keeps the events of each part contiguous, so the summary also determines their subtrees.
Only a parallel node or a fall-through needs another pass.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lag,
    last,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sort_array,
    split,
    struct,
    when,
)

from caseweave.mining.cuts import (
    TRACE_BOUNDARY,
    Edges,
    get_activities,
    find_cut,
    get_start_end_activities,
)
from caseweave.operators.event_log import EventLog
from caseweave.operators.skew import lookup_join
from caseweave.operators.small_groups import apply_per_group
from caseweave.operators.traces import IS_SINGLE_CHUNK, trace_pieces
from caseweave.sources.storage import materialize

ROOT_NODE_ID = "0"

# Activities are encoded as code points between Latin-1 and the surrogates, none of which is a regex metacharacter.
FIRST_CODE_POINT = 0x100
MAX_ALPHABET_SIZE = 0xD800 - FIRST_CODE_POINT


class Node(NamedTuple):
    """A process tree node. If `breaks` is set, the node is open and holds the regexes that derive its sublog."""

    node: str
    operator: str | None = None
    is_cut: bool = False
    letter: str | None = None
    breaks: str | None = None
    hidden: str | None = None


NODE_SCHEMA = "node string, operator string, is_cut boolean, letter string, breaks string, hidden string"


class Summary(NamedTuple):
    """A sublog's single-activity runs as (predecessor, activity, successor), and its activities with self-loops.

    `once` holds the activities that occur exactly once in every trace, or None if computing them needs another pass.
    """

    runs: set[tuple[str, str, str]]
    repeated: set[str]
    once: set[str] | None = None

    def edges(self) -> Edges:
        """Return the edges of the directly-follows graph."""
        run_edges = {edge for run in self.runs for edge in pairwise(run)}
        return run_edges | {(activity, activity) for activity in self.repeated}

    def bridges(self, activity: str) -> Edges:
        """Return the edges created by removing an activity from every trace."""
        return {
            (before, after) for before, middle, after in self.runs if middle == activity
        }

    def within(self, part: set[str]) -> "Summary":
        """Return the summary of the contiguous subtraces that contain only the activities in `part`."""
        runs = {
            tuple(char if char in part else TRACE_BOUNDARY for char in run)
            for run in self.runs
            if run[1] in part
        }
        return Summary(runs, self.repeated & part)


def discover_inductive(log: EventLog, by: Sequence[str] = ()) -> DataFrame:
    """Discover each process's tree as rows of `node`, `parent`, `position`, `operator`, `label` and `is_cut`.

    `by` must be part of the case key. Leaves have no operator, and silent leaves also have no label. `is_cut` is
    false where the operator comes from empty traces or a fall-through.
    """
    process_keys = list(by) or ["_process"]
    segments = materialize(_deduplicate_segments(log, by, process_keys))
    labels = segments.select(
        *process_keys, explode(array_distinct("activities")).alias("label")
    )
    alphabets = materialize(
        labels.groupBy(*process_keys).agg(
            sort_array(collect_set("label")).alias("alphabet")
        )
    )
    sublogs = _encode_traces(segments, alphabets, process_keys)
    keys = [*process_keys, "sublog"]
    finished_nodes = []
    while True:
        sublogs = materialize(
            _with_preceding_context(sublogs)
            if log.ordering.heavy
            else sublogs.withColumn("lead", lit(TRACE_BOUNDARY))
        )
        summaries = _summarize_sublogs(
            sublogs, keys, has_cut_traces=bool(log.ordering.heavy)
        )
        nodes = materialize(
            apply_per_group(summaries, keys, _expand_sublog, NODE_SCHEMA)
        )
        nodes = nodes.withColumn("node", concat("sublog", "node"))
        finished_nodes.append(nodes.where("breaks IS NULL"))
        split_rules = nodes.where("breaks IS NOT NULL").select(
            *keys, "node", "breaks", "hidden"
        )
        if split_rules.isEmpty():
            return _label_nodes(
                reduce(DataFrame.union, finished_nodes), alphabets, process_keys
            ).drop("_process")
        sublogs = _split_sublogs(lookup_join(sublogs, split_rules, keys), process_keys)


def _deduplicate_segments(
    log: EventLog, by: Sequence[str], process_keys: list[str]
) -> DataFrame:
    """Deduplicate traces by variant. Only the segments of a split trace keep their case key, in the `trace` column."""
    segments = (
        trace_pieces(log)
        if by
        else trace_pieces(log).withColumn(process_keys[0], lit(0))
    )
    trace_key = when(~expr(IS_SINGLE_CHUNK), struct(*log.case)).alias("trace")
    return segments.select(
        *process_keys, trace_key, "piece", "is_last", "activities"
    ).distinct()


def _encode_traces(
    segments: DataFrame, alphabets: DataFrame, process_keys: list[str]
) -> DataFrame:
    """Build the root sublogs, encoding each activity as a character based on its index in the process's alphabet."""
    char = f"decode(unhex(lpad(hex({FIRST_CODE_POINT} + index), 4, '0')), 'UTF-16BE')"
    checked_char = f"IF(index < {MAX_ALPHABET_SIZE}, {char}, raise_error('A process has over {MAX_ALPHABET_SIZE} activities'))"
    encodings = alphabets.select(
        *process_keys,
        expr(
            f"map_from_arrays(alphabet, transform(alphabet, (label, index) -> {checked_char})) AS letters"
        ),
    )
    text = f"array_join(transform(activities, label -> letters[label]), '') || IF(is_last, '{TRACE_BOUNDARY}', '') AS text"
    joined = lookup_join(segments, encodings, process_keys)
    return joined.select(
        *process_keys, lit(ROOT_NODE_ID).alias("sublog"), "trace", "piece", expr(text)
    )


def _collapse_repeats(text: Column) -> Column:
    return regexp_replace(text, r"(?s)(.)\1++", "$1")


def _with_preceding_context(sublogs: DataFrame) -> DataFrame:
    """Add `lead`: the last two characters before a segment (repeats collapsed), or `TRACE_BOUNDARY` at trace start."""
    keys = ["sublog", "trace", "piece"]
    trace_window = Window.partitionBy("sublog", "trace").orderBy("piece")
    segments = sublogs.where("trace IS NOT NULL")
    tails = segments.select(
        *keys, right(_collapse_repeats(col("text")), lit(2)).alias("tail")
    )
    extended_tail = _collapse_repeats(
        concat(lag("tail", default=TRACE_BOUNDARY).over(trace_window), "tail")
    )
    tails = tails.withColumn(
        "tail", when(length(extended_tail) >= 2, right(extended_tail, lit(2)))
    )
    prefix = last("tail", ignorenulls=True).over(
        trace_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = tails.select(*keys, coalesce(prefix, lit(TRACE_BOUNDARY)).alias("lead"))
    return segments.join(prefixes, keys).unionByName(
        sublogs.where("trace IS NULL").withColumn("lead", lit(TRACE_BOUNDARY))
    )


def _summarize_sublogs(
    sublogs: DataFrame, keys: list[str], has_cut_traces: bool
) -> DataFrame:
    """Count each sublog's n-grams (`letters`): doubled characters, trigrams with repeats collapsed, and unigrams.

    A doubled `TRACE_BOUNDARY` indicates an empty trace. A unigram's `count` is the number of traces that contain it
    exactly once. For `TRACE_BOUNDARY`, that is the number of non-empty traces.
    """
    text = concat("lead", "text")
    repeats = regexp_extract_all(text, lit(r"(?s)(.)\1"), 0)
    trigrams = regexp_extract_all(_collapse_repeats(text), lit(r"(?s)(?=(...))"), 1)
    distinct_chars = array_distinct(regexp_extract_all("text", lit("(?s)."), 0))
    is_full_trace = col("trace").isNull() & (col("text") != TRACE_BOUNDARY)
    unigrams = F.filter(
        distinct_chars, lambda char: is_full_trace & (_count_occurrences(char) == 1)
    )
    ngrams = sublogs.select(
        *keys, explode(concat(repeats, trigrams, unigrams)).alias("letters")
    )
    if has_cut_traces:
        segments = sublogs.where("trace IS NOT NULL")
        boundary_counts = segments.select(
            *keys, "trace", "piece", _count_occurrences(lit(TRACE_BOUNDARY)).alias("n")
        )
        running_total = F.sum("n").over(
            Window.partitionBy("sublog", "trace").orderBy("piece")
        )
        segments = segments.join(
            boundary_counts.withColumn("n", running_total - col("n")),
            [*keys, "trace", "piece"],
        )
        subtraces = posexplode(split("text", f"(?<=[{TRACE_BOUNDARY}])")).alias(
            "k", "text"
        )
        char_counts = segments.select(*keys, "trace", "n", subtraces).withColumn(
            "letters", explode(distinct_chars)
        )
        char_counts = char_counts.groupBy(
            *keys, "trace", expr("n + k AS number"), "letters"
        )
        char_counts = char_counts.agg(
            F.sum(_count_occurrences(col("letters"))).alias("n")
        )
        char_counts = char_counts.withColumn(
            "kinds", count("*").over(Window.partitionBy("sublog", "trace", "number"))
        )
        ngrams = ngrams.union(
            char_counts.where("n = 1 AND kinds > 1").select(*keys, "letters")
        )
    return ngrams.groupBy(*keys, "letters").count()


def _count_occurrences(char: Column) -> Column:
    return length("text") - length(replace("text", char))


def _split_sublogs(sublogs_with_rules: DataFrame, process_keys: list[str]) -> DataFrame:
    """Apply each open node's split rule and deduplicate the resulting traces.

    The last character of `lead` is prepended as context for the first replacement and then stripped. Runs are capped
    at three characters: longer runs cannot change any later summary, and capping them lets more traces deduplicate.
    """
    split_text = expr(
        f"substring(regexp_replace(right(lead, 1) || text, breaks, '{TRACE_BOUNDARY}'), 2)"
    )
    text = regexp_replace(
        regexp_replace(split_text, col("hidden"), ""), r"(?s)(.)\1{3,}+", "$1$1$1"
    )
    subtraces = f"IF(trace IS NULL, regexp_extract_all(text, '[^{TRACE_BOUNDARY}]*+[{TRACE_BOUNDARY}]', 0), array(text))"
    children = sublogs_with_rules.select(
        *process_keys, col("node").alias("sublog"), "trace", "piece", text.alias("text")
    )
    return (
        children.withColumn("text", explode(expr(subtraces)))
        .where("text != ''")
        .distinct()
    )


def _label_nodes(
    nodes: DataFrame, alphabets: DataFrame, process_keys: list[str]
) -> DataFrame:
    return nodes.join(alphabets, process_keys).select(
        *process_keys,
        "node",
        expr("nullif(regexp_extract(node, '(.*)[.]'), '') AS parent"),
        expr("int(substring_index(node, '.', -1)) AS position"),
        "operator",
        expr(f"get(alphabet, ascii(letter) - {FIRST_CODE_POINT}) AS label"),
        "is_cut",
    )


def _expand_sublog(rows: list[tuple[str, int]]) -> Iterator[Node]:
    counts = dict(rows)
    repeated = {ngram[0] for ngram in counts if len(ngram) == 2}
    runs = {
        tuple(ngram)
        for ngram in counts
        if len(ngram) == 3 and ngram[1] != TRACE_BOUNDARY
    }
    once_per_trace = {
        ngram for ngram, n in rows if len(ngram) == 1 and n == counts[TRACE_BOUNDARY]
    }
    return _expand_node(
        "",
        Summary(runs, repeated - {TRACE_BOUNDARY}, once_per_trace - {TRACE_BOUNDARY}),
        has_empty_trace=TRACE_BOUNDARY in repeated,
    )


def _expand_node(path: str, summary: Summary, has_empty_trace: bool) -> Iterator[Node]:
    if has_empty_trace:
        yield from (Node(path, "xor"), Node(f"{path}.0"))
        path = f"{path}.1"
    edges = summary.edges()
    cut = find_cut(edges)
    if cut is None:
        yield from _apply_fall_through(path, summary, edges)
        return
    operator, parts = cut
    yield Node(path, operator, is_cut=True)
    part_index = {
        activity: index for index, part in enumerate(parts) for activity in part
    }
    for index, part in enumerate(parts):
        if operator == "and":
            yield _make_open_node(f"{path}.{index}", set(part_index), part)
        else:
            is_optional = operator == "seq" and any(
                part_index.get(a, -1) < index < part_index.get(b, len(parts))
                for a, b in edges
            )
            yield from _expand_node(
                f"{path}.{index}", summary.within(part), is_optional
            )


def _apply_fall_through(path: str, summary: Summary, edges: Edges) -> list[Node]:
    """Handle a sublog with no cut: try activity-once-per-trace, activity-concurrent, tau loops, then a flower model."""
    activities = get_activities(edges)
    left_path, right_path = f"{path}.0", f"{path}.1"
    if len(activities) == 1 and not summary.repeated:
        return [Node(path, letter=min(activities))]
    if len(activities) == 1:
        return [
            Node(path, "loop"),
            Node(left_path, letter=min(activities)),
            Node(right_path),
        ]
    if summary.once is None:
        return [_make_open_node(path, activities, activities)]
    for activity in sorted(summary.once or activities):
        if summary.once or find_cut(
            {edge for edge in edges if activity not in edge} | summary.bridges(activity)
        ):
            concurrent_part = {activity}
            return [
                Node(path, "and"),
                _make_open_node(left_path, activities, concurrent_part),
                _make_open_node(right_path, activities, activities - concurrent_part),
            ]
    starts, ends = get_start_end_activities(edges)
    for loop_ends in (ends, activities):
        if any(a in loop_ends and b in starts for a, b in edges):
            restart_pattern = f"|(?<=[{_join_sorted_letters(loop_ends)}])(?=[{_join_sorted_letters(starts)}])"
            return [
                Node(path, "loop"),
                _make_open_node(left_path, activities, activities, restart_pattern),
                Node(right_path),
            ]
    leaves = [
        Node(f"{left_path}.{index}", letter=char)
        for index, char in enumerate(sorted(activities))
    ]
    return [Node(path, "loop"), Node(left_path, "xor"), *leaves, Node(right_path)]


def _join_sorted_letters(activities: set[str]) -> str:
    return "".join(sorted(activities))


def _make_open_node(
    path: str, scope: set[str], projection: set[str], restart_pattern: str = ""
) -> Node:
    """Create an open node that splits traces outside `scope` and at `restart_pattern`, and keeps only `projection`."""
    return Node(
        path,
        breaks=f"[^{_join_sorted_letters(scope)}]++{restart_pattern}",
        hidden=f"[^{_join_sorted_letters(projection)}{TRACE_BOUNDARY}]++",
    )
