"""Match each trace to the nearest frequent variant (prototype) by edit distance.

Traces are encoded with one character per activity so that Spark's `levenshtein` can compare them. Activities
that appear in no prototype can never match, so they share a placeholder character.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    bool_and,
    col,
    desc,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)

from caseweave.operators.event_log import EventLog
from caseweave.operators.skew import lookup_join, target_task_count
from caseweave.operators.small_groups import apply_per_group
from caseweave.operators.traces import (
    IS_SINGLE_CHUNK,
    SEPARATOR,
    merge_trace_chunks,
    trace_pieces,
)
from caseweave.sources.storage import materialize


def nearest_prototypes(log: EventLog, n_prototypes: int) -> DataFrame:
    """Return the `prototype_rank` of each case's nearest frequent variant and the edit `distance` to it."""
    chunks = materialize(trace_pieces(log))
    prototypes = _top_variants(log, chunks, n_prototypes)
    labels = sorted({activity for prototype in prototypes for activity in prototype})
    char_by_label = {label: chr(ord("A") + index) for index, label in enumerate(labels)}
    encoded_prototypes = {
        rank: "".join(map(char_by_label.get, prototype))
        for rank, prototype in enumerate(prototypes, start=1)
    }
    encoded_col = array_join(
        transform(
            "activities",
            lambda activity: _literal_map(char_by_label, "string")[activity],
        ),
        "",
        "?",
    )
    encoded_chunks = chunks.withColumn("word", encoded_col)
    nearest_df = encoded_chunks.where(IS_SINGLE_CHUNK).select(
        *log.case, _nearest_prototype(encoded_prototypes).alias("nearest")
    )
    if log.ordering.heavy:
        nearest_df = nearest_df.union(
            _nearest_for_chunked_traces(
                encoded_chunks.where(f"NOT ({IS_SINGLE_CHUNK})"),
                log.case,
                encoded_prototypes,
            )
        )
    return nearest_df.select(*log.case, "nearest.prototype_rank", "nearest.distance")


def _top_variants(log: EventLog, pieces: DataFrame, k: int) -> list[list[str]]:
    """Return the `k` most frequent variants. Multi-chunk traces are merged only if they could rank in the top `k`."""

    def collect_top_k(case_traces: DataFrame) -> list[Row]:
        variant_counts = case_traces.groupBy("activities").count()
        return (
            variant_counts.orderBy(
                desc("count"), array_join("activities", SEPARATOR), "activities"
            )
            .limit(k)
            .collect()
        )

    top_rows = collect_top_k(pieces.where(IS_SINGLE_CHUNK))
    min_case_count = top_rows[-1]["count"] if len(top_rows) == k else 1
    if log.ordering.heavy and pieces.where("piece = 1").count() >= min_case_count:
        top_rows = collect_top_k(merge_trace_chunks(log, pieces))
    return [row["activities"] for row in top_rows]


def _literal_map(mapping: dict, key_type: str) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))).cast(
        f"map<{key_type},string>"
    )


def _nearest_prototype(prototypes: dict[int, str]) -> Column:
    """Return the minimum edit `distance` from `word` to any prototype, breaking ties by lowest `prototype_rank`."""

    def score_prototype(rank: Column, prototype: Column) -> Column:
        distance = when(prototype == col("word"), 0).otherwise(
            levenshtein(prototype, "word")
        )
        return struct(
            distance.cast("long").alias("distance"), rank.alias("prototype_rank")
        )

    return array_min(
        map_values(transform_values(_literal_map(prototypes, "long"), score_prototype))
    )


def _nearest_for_chunked_traces(
    encoded_chunks: DataFrame, case_keys: list[str], prototypes: dict[int, str]
) -> DataFrame:
    """Find each multi-chunk trace's nearest prototype by optimally aligning its chunks to consecutive substrings."""
    prototype = _literal_map(prototypes, "long")[col("prototype_rank")]
    ranks = explode(lit(list(prototypes)).cast("array<long>"))
    chunk_matches_sql = "word = substr(prototype, int(IF(is_last, -length(word), piece * length(word) + 1)), length(word))"
    match_stats = encoded_chunks.withColumn("prototype_rank", ranks).withColumn(
        "prototype", prototype
    )
    match_stats = match_stats.groupBy(
        *case_keys, "prototype_rank", length("prototype").alias("m")
    )
    match_stats = materialize(
        match_stats.agg(
            F.sum(length("word")).alias("n"),
            bool_and(expr(chunk_matches_sql)).alias("agrees"),
        )
    )
    exact_matches = match_stats.where("agrees AND m = n").select(
        *case_keys, "prototype_rank", lit(0).cast("long").alias("distance")
    )
    # Prune candidates by length: edit distance is at least the length difference and at most the longer length.
    min_prototype_length = min(map(len, prototypes.values()), default=0)
    candidates = match_stats.where(
        f"abs(m - n) <= greatest(n, {min_prototype_length})"
    ).join(exact_matches, case_keys, "left_anti")

    @arrow_udf("array<long>")
    def seaweed_comb_udf(chunks: pa.Array, ranks: pa.Array) -> pa.Array:
        pairs = zip(chunks.to_pylist(), ranks.to_pylist())
        return pa.array(
            [_seaweed_comb(chunk, prototypes[rank]) for chunk, rank in pairs],
            pa.list_(pa.int64()),
        )

    pairs_df = lookup_join(
        encoded_chunks.select(*case_keys, "piece", "word"),
        candidates.select(*case_keys, "prototype_rank"),
        case_keys,
    )
    pairs_df = pairs_df.repartition(
        target_task_count(encoded_chunks.sparkSession), *case_keys, "piece"
    )
    origins_df = pairs_df.select(
        *case_keys,
        "prototype_rank",
        "piece",
        length("word"),
        seaweed_comb_udf("word", "prototype_rank"),
    )
    origins_df = origins_df.toDF(*case_keys, "prototype_rank", "piece", "n", "origins")
    distances = apply_per_group(
        origins_df, [*case_keys, "prototype_rank"], _merge_chunk_lcs, "distance long"
    ).union(exact_matches)
    return distances.groupBy(*case_keys).agg(
        F.min(struct("distance", "prototype_rank"))
    )


def _seaweed_comb(chunk: str, prototype: str) -> np.ndarray:
    """Compare a chunk with all substrings of a prototype at once using seaweed combing (Tiskin, 2008).

    With a sentinel before each character, the edit distance is the sum of the original lengths minus the length
    of the longest common subsequence (LCS). For a substring starting at s, the LCS length is the number of its
    positions whose returned origin is less than s.
    """
    chunk_codes, prototype_codes = (
        [code for char in text for code in (0, ord(char))]
        for text in (chunk, prototype)
    )
    chunk_codes, strands, origins = (
        np.array([-1, *chunk_codes]),
        -np.arange(len(chunk_codes) + 1),
        [],
    )
    for position, code in enumerate(prototype_codes):
        strands[0] = position
        reset_offsets = (chunk_codes == code).cumsum() * (
            len(chunk_codes) + len(prototype_codes)
        )
        running_max = np.maximum.accumulate(strands + reset_offsets) - reset_offsets
        strands[1:] -= np.diff(running_max)
        origins.append(running_max[-1])
    return np.array(origins)


def _merge_chunk_lcs(pieces: list[tuple[int, int, list[int]]]) -> list[tuple[int]]:
    """Compute the edit distance by extending the LCS length for each prototype prefix one chunk at a time."""
    lcs_lengths = np.zeros(len(pieces[0][2]) + 1, np.int64)
    for _, _, origins in pieces:
        lcs_by_start = lcs_lengths.copy()
        for position, origin in enumerate(origins):
            lcs_by_start[max(origin + 1, 0) : position + 1] += 1
            lcs_lengths[position + 1] = lcs_by_start[: position + 2].max()
    return [
        (
            sum(chunk_length for _, chunk_length, _ in pieces)
            + len(lcs_lengths) // 2
            - int(lcs_lengths[-1]),
        )
    ]
