"""Frequent fragment mining: contiguous activity sequences that occur in many cases."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from caseweave.functions.times import elapsed_time
from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import position
from caseweave.operators.skew import repartition_if_large, lookup_join, sort_merge_join
from caseweave.operators.traces import SEPARATOR
from caseweave.sources.storage import materialize

# Number of events by which each iteration extends the fragments.
STRIDE = 8

# Number of fragment start positions per block. A block also holds the following events needed to complete a stride.
BLOCK_EVENTS = 128


def frequent_fragments(
    log: EventLog, min_share: float, min_cases: int = 2
) -> DataFrame:
    """Find every frequent `fragment` of two or more events, with its occurrence count `n` and mean time span.

    A fragment cannot be more frequent than its prefix, so each iteration extends only the occurrences that were still
    frequent at full length in the previous one, until none remain. Traces are split into overlapping blocks, so a case
    of any length is distributed across tasks. Single-block cases are counted locally, and only multi-block cases need
    a distinct count with a shuffle. The prefix matched by earlier iterations is identified by a 128-bit digest.
    """
    block_key = [*log.case, "block"]
    n_occurrences = log.ordering.heavy.n_rows * STRIDE
    first_block, last_block = (
        expr(f"greatest(_position - {lookback}, 0) DIV {BLOCK_EVENTS}")
        for lookback in (STRIDE, 1)
    )
    events = log.scan(_position=position()).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    sorted_events = sort_array(
        collect_list(struct("_position", "activity", "ts"))
    ).alias("events")
    array_columns = col("events.activity").alias("activities"), col("events.ts").alias(
        "times"
    )
    is_single_block = expr(f"block = 0 AND size(events) <= {BLOCK_EVENTS} AS is_whole")
    blocks = materialize(
        events.groupBy(*block_key)
        .agg(sorted_events)
        .select(*block_key, *array_columns, is_single_block)
    )
    n_cases = blocks.where("block = 0").count()

    starts_expr = f"posexplode(slice(times, 1, {BLOCK_EVENTS})) AS (start, since)"
    candidates = repartition_if_large(
        blocks.repartition(*block_key), block_key, n_occurrences
    )
    candidates = candidates.selectExpr("*", starts_expr, "X'' AS stem")
    prefixes, results = None, []
    for prefix_length in count(0, STRIDE):
        extended = candidates.selectExpr(
            "*", f"posexplode(slice(times, start + 1, {STRIDE})) AS (k, until)"
        )
        extended = extended.withColumn(
            "added", expr("slice(activities, start + 1, k + 1)")
        )
        span = elapsed_time(col("since"), col("until"))
        block_stats = extended.groupBy(*block_key, "is_whole", "stem", "added").agg(
            F.count("*").alias("n"),
            F.count(span).alias("n_timed"),
            F.sum(span).alias("total_span_s"),
        )
        n_multi_block_cases = count_distinct(
            *[when(~col("is_whole"), col(name)) for name in log.case]
        )
        stats = block_stats.groupBy("stem", "added").agg(
            F.sum("n").alias("n"),
            (count_if("is_whole") + n_multi_block_cases).alias("n_cases"),
            try_divide(F.sum("total_span_s"), F.sum("n_timed")).alias("mean_span_s"),
        )
        stats = stats.withColumn("case_share", col("n_cases") / max(n_cases, 1))
        stats = stats.where(
            (col("n_cases") >= min_cases) & (col("case_share") >= min_share)
        )
        stats = (
            stats.withColumn("fragment", lit(None))
            if prefixes is None
            else stats.join(prefixes, "stem")
        )
        digest = expr("unhex(md5(hex(stem) || to_json(added)))")
        fragment_columns = {
            "fragment": concat_ws(SEPARATOR, "fragment", "added"),
            "length": prefix_length + size("added").cast("long"),
        }
        results.append(
            materialize(stats.withColumns(fragment_columns | {"stem": digest}))
        )
        frequent = results[-1].where(col("length") == prefix_length + STRIDE)
        prefixes = frequent.select("stem", "fragment")
        n_candidates = frequent.agg(F.sum("n")).first()[0]
        if not n_candidates:
            break
        next_stride_columns = {
            "stem": digest,
            "block": expr(f"block + (start + {STRIDE}) DIV {BLOCK_EVENTS}"),
            "start": (col("start") + STRIDE) % BLOCK_EVENTS,
        }
        extendable = extended.where(col("k") == STRIDE - 1).withColumns(
            next_stride_columns
        )
        extendable = lookup_join(
            extendable, prefixes.select("stem"), ["stem"], "left_semi"
        )
        extendable = materialize(
            extendable.select(*block_key, "start", "since", "stem")
        )
        eligible_blocks = blocks.where(
            f"NOT is_whole OR size(times) > {prefix_length + STRIDE}"
        )
        candidates = sort_merge_join(
            extendable,
            eligible_blocks,
            block_key,
            n_candidates * STRIDE + log.ordering.heavy.n_rows,
        )
    fragments = reduce(DataFrame.unionByName, results).where("length >= 2")
    return fragments.select(
        "fragment", "length", "n", "n_cases", "case_share", "mean_span_s"
    )
