"""Build traces (the ordered activities of a case) and variants (the distinct traces)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    flatten,
    length,
    lit,
    lpad,
    max_by,
    min_by,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from caseweave.functions.numbers import integer_divide
from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import (
    Ordering,
    following,
    group_sum,
    position,
    running_sum,
)
from caseweave.operators.skew import repartition_if_large, salted_join
from caseweave.sources.storage import materialize

SEPARATOR = ","
MIN_CHUNK_EVENTS = 1_000
MAX_CHUNK_EVENTS = 100_000
BLOCK_CHARS = 16_384

# Matches a chunk that contains its case's entire trace.
IS_SINGLE_CHUNK = "piece = 0 AND is_last"


def trace_pieces(log: EventLog) -> DataFrame:
    """Split traces into bounded chunks with the case key, a 0-based `piece`, `is_last`, `activities` and time range.

    Each trace is a single chunk unless the log has skewed cases. If it does, the chunk size is about the square root
    of the longest case's length, which bounds both the chunk size and the number of chunks per case.
    """
    if log.pieces is not None:
        return log.pieces
    ordering = log.ordering
    if ordering.heavy:
        max_case_events = max(ordering.heavy.rows_by_hash.values())
        chunk_size = min(
            max(MIN_CHUNK_EVENTS, math.sqrt(max_case_events)),
            MAX_CHUNK_EVENTS,
            ordering.heavy.rows_per_part,
        )
        numbered = log.scan(_position=position(), _next=following(col("activity")))
        grouped = numbered.groupBy(
            *log.case,
            integer_divide(col("_position") - 1, math.ceil(chunk_size)).alias("piece"),
        )
        sort_cols = [col("_position")]
        metadata_cols = [bool_or(col("_next").isNull()).alias("is_last")]
    else:
        # Repartition first: a map-side collect_list doesn't reduce shuffle size, and it is cheaper on co-located rows.
        grouped = repartition_if_large(
            log.events.repartition(*log.case), log.case, ordering.heavy.n_rows
        ).groupBy(*log.case)
        sort_cols = ordering.sort_fields()
        metadata_cols = [lit(0).cast("long").alias("piece"), lit(True).alias("is_last")]
    activities = sort_array(collect_list(struct(*sort_cols, "activity")))["activity"]
    return grouped.agg(
        *metadata_cols,
        activities.alias("activities"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
    )


def materialize_trace_chunks(log: EventLog) -> EventLog:
    """Return the log with its `trace_pieces` materialized for reuse."""
    return (
        log
        if log.pieces is not None
        else log.with_pieces(materialize(trace_pieces(log)))
    )


def collect_in_chunk_order(value: Column) -> Column:
    """Return an aggregate that collects `value` from a case's chunks into an array, in trace order."""
    return sort_array(collect_list(struct("piece", value.alias("value"))))["value"]


def merge_trace_chunks(log: EventLog, chunks: DataFrame) -> DataFrame:
    """Merge a log's `trace_pieces` into one row per case, as returned by `build_traces`."""
    trace_str = array_join("activities", SEPARATOR)
    n_events = size("activities").cast("long")
    first = element_at("activities", 1)
    last = element_at("activities", -1)
    if not log.ordering.heavy:
        trace_cols = {
            "trace": trace_str,
            "n_events": n_events,
            "first_activity": first,
            "last_activity": last,
        }
        return chunks.withColumns(trace_cols).drop("piece", "is_last")
    return chunks.groupBy(*log.case).agg(
        flatten(collect_in_chunk_order(col("activities"))).alias("activities"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        array_join(collect_in_chunk_order(trace_str), SEPARATOR).alias("trace"),
        F.sum(n_events).alias("n_events"),
        min_by(first, "piece").alias("first_activity"),
        max_by(last, "piece").alias("last_activity"),
    )


def build_traces(log: EventLog) -> DataFrame:
    """Return one row per case with its `activities`, `trace` string, event count, first and last activity and time range.

    A very long case is sorted in parallel, but its trace is a single value and must fit in one row. Jobs that don't
    output full traces use `trace_pieces` instead.
    """
    return merge_trace_chunks(log, trace_pieces(log))


def build_trace_keys(log: EventLog, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return a `trace` key per case that compares and sorts like the trace string but stays short for skewed cases.

    Each string is split into fixed-size blocks. The first block is kept as is, and each later one is replaced by its
    rank among all distinct blocks, as 16 hex digits. No task holds the full string of a long case.
    """
    trace_str = array_join("activities", SEPARATOR)
    if not log.ordering.heavy:
        return trace_pieces(log).select(*log.case, trace_str.alias("trace"))
    trace_str = concat_ws(SEPARATOR, when(col("piece") > 0, ""), trace_str)
    chunks = materialize(
        trace_pieces(log).select(
            *log.case, "piece", "is_last", trace_str.alias("trace")
        )
    )
    is_short = expr(IS_SINGLE_CHUNK) & (length("trace") <= block_chars)
    blocks = materialize(
        _split_into_equal_blocks(chunks.where(~is_short), log.case, block_chars)
    )
    distinct_blocks = materialize(blocks.select("trace").distinct())
    ranks = Ordering(distinct_blocks, [], ["trace"]).scan(
        distinct_blocks, _rank=position()
    )
    ranked = salted_join(blocks, ranks, ["trace"], spread_by=[*log.case, "piece"])
    encoded_block = when(col("piece") == 0, col("trace")).otherwise(
        lpad(F.hex("_rank"), 16, "0")
    )
    encoded_keys = ranked.groupBy(*log.case).agg(
        array_join(collect_in_chunk_order(encoded_block), "").alias("trace")
    )
    return chunks.where(is_short).select(*encoded_keys.columns).union(encoded_keys)


def _split_into_equal_blocks(
    chunks: DataFrame, case_cols: list[str], block_chars: int
) -> DataFrame:
    """Re-split each case's `trace` chunks into blocks of `block_chars` characters. The last block may be shorter."""
    lengths = chunks.select(*case_cols, "piece", length("trace").alias("_length"))
    start_offset = F.sum("_length").over(
        Window.partitionBy(*case_cols).orderBy("piece")
    ) - col("_length")
    with_offsets = chunks.join(
        lengths.withColumn("_start", start_offset), [*case_cols, "piece"]
    )
    block_ids = expr(
        f"sequence(_start DIV {block_chars}, (_start + _length - 1) DIV {block_chars})"
    )
    offset_sql = f"greatest(_block * {block_chars} - _start, 0)"
    fragment = expr(
        f"substring(trace, int({offset_sql}) + 1, int((_block + 1) * {block_chars} - _start - {offset_sql}))"
    )
    blocks = with_offsets.withColumn("_block", explode(block_ids)).groupBy(
        *case_cols, "_block"
    )
    return blocks.agg(
        array_join(collect_in_chunk_order(fragment), "").alias("trace")
    ).withColumnRenamed("_block", "piece")


def count_variants(case_traces: DataFrame) -> DataFrame:
    """Return each distinct `trace` in a per-case trace table as a `variant`, with its `n_cases`."""
    return case_traces.groupBy(col("trace").alias("variant")).agg(
        count("*").alias("n_cases")
    )


def rank_variants(variant_counts: DataFrame) -> DataFrame:
    """Add `variant_rank` (by descending frequency, then variant), the cumulative cases `covered` and `total_cases`."""
    variant_counts = materialize(variant_counts).withColumn("_rarity", -col("n_cases"))
    n_cases = col("n_cases")
    ranked = Ordering(variant_counts, [], ["_rarity", "variant"]).scan(
        variant_counts,
        variant_rank=position(),
        covered=running_sum(n_cases),
        total_cases=group_sum(n_cases),
    )
    return ranked.drop("_rarity")


def keep_frequent_variants(log: EventLog, coverage: float) -> EventLog:
    """Keep whole cases of the top variants that together reach a `coverage` fraction of cases. Adds `variant_rank`."""
    case_traces = materialize(build_trace_keys(log))
    ranked = rank_variants(count_variants(case_traces))
    top_variants = ranked.where(
        col("covered") - col("n_cases") < col("total_cases") * coverage
    )
    # The full keys are needed to break ties in the ranking. The join back to the cases needs only their digests.
    top_variants = top_variants.select(
        unhex(sha2("variant", 256)).alias("_digest"), "variant_rank"
    )
    cases = case_traces.select(*log.case, unhex(sha2("trace", 256)).alias("_digest"))
    return log.join_cases(
        salted_join(cases, top_variants, ["_digest"], spread_by=log.case).drop(
            "_digest"
        )
    )


def frequent_variants(log: EventLog, min_share: float, error: float) -> DataFrame:
    """Return every variant with at least `min_share` of the cases, and none with less than `min_share - error`.

    Uses mergeable frequent-item sketches to avoid shuffling the long tail. The absolute error of `approx_cases` is
    less than `error / 2 * total_cases`.
    """
    chunks = trace_pieces(log)
    case_traces = chunks.where("piece = 0").select(
        when(col("is_last"), array_join("activities", SEPARATOR)).alias("trace")
    )
    if log.ordering.heavy:
        # Multi-chunk traces only count towards the total, unless there are enough of them to form a frequent variant.
        multi_chunk_share = case_traces.agg(
            avg(col("trace").isNull().cast("int"))
        ).first()[0]
        case_traces = (
            merge_trace_chunks(log, chunks)
            if (multi_chunk_share or 0) >= min_share
            else case_traces
        )
    cutoff = min_share - error / 2
    # A sketch that tracks n items has a count error of at most 2.7 / n of the total.
    max_items_tracked = math.ceil(5.4 / error)
    sketches = case_traces.groupBy(spark_partition_id() % 64).agg(
        expr(f"approx_top_k_accumulate(trace, {max_items_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    # Sketches can't be combined over empty input. Grouping by a constant yields no groups for an empty log.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("total_cases"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {min(max_items_tracked, math.ceil(2 / cutoff))}))",
            "total_cases",
        )
        .where(col("item").isNotNull() & (col("count") >= col("total_cases") * cutoff))
        .select(
            col("item").alias("variant"),
            col("count").alias("approx_cases"),
            "total_cases",
        )
    )


def filtered_trace_variants(log: EventLog, filtered_log: EventLog) -> DataFrame:
    """Return the distinct traces in `filtered_log`, each with the number of events dropped relative to `log`."""
    original_sizes = log.events.groupBy(*log.case).agg(count("*").alias("n_before"))
    filtered_traces = original_sizes.join(
        build_traces(filtered_log).hint("merge"), log.case, "left"
    ).fillna({"trace": "", "n_events": 0})
    return filtered_traces.groupBy(col("trace").alias("skeleton")).agg(
        count("*").alias("n_cases"),
        F.sum(col("n_before") - col("n_events")).alias("n_dropped"),
        F.min(struct(*log.case)).alias("example"),
    )
