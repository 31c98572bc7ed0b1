"""Detection and removal of benchmark contamination in training text."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    sha2,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from caseweave.llm.frames import join_lookup, column, stored, with_struct_fields
from caseweave.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    find_matching_windows,
)
from caseweave.llm.texts import map_texts, pieces, to_utf8_bytes, values
from caseweave.llm.window_screen import (
    BloomFilter,
    build_bloom_filter,
    might_contain_window,
)
from caseweave.operators.ordering import Ordering, running_sum
from caseweave.sources.storage import materialize

WINDOW_SIZE = 13
MAX_COVERAGE = 0.05
# Bytes of benchmark text per automaton. An automaton can use up to 100x this much memory.
SHARD_BYTES = 2 << 20
# Multi-shard benchmarks use a Bloom filter with one byte per byte of text, capped at this size.
MAX_BLOOM_FILTER_BYTES = 64 << 20

# Lowercases A-Z and maps all non-alphanumeric ASCII characters to spaces.
NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())

SPANS_TYPE = "array<struct<start: long, end: long>>"
MATCHES_SCHEMA = f"longest_match long, item_ids array<string>, spans {SPANS_TYPE}"
SCAN_RESULT_SCHEMA = f"n_words long, n_hit long, {MATCHES_SCHEMA}, clean_text string"


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    max_coverage: float = MAX_COVERAGE,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the words in each text that match a `window`-word n-gram of a benchmark item, or an entire shorter item.

    Adds `n_words`; `n_hit`, the number of matched words; `spans`, their zero-based, end-exclusive word ranges;
    `longest_match`, the longest match against a single item; the sorted `item_ids`; `clean_text`, with each span
    replaced by a newline; and `contaminated`, whether the spans cover at least `max_coverage` of the words. Matching
    ignores ASCII case and punctuation. Null texts have no words. Item ids are deduplicated; an item with a null id
    still matches but is omitted from `item_ids`.

    A benchmark of up to `shard_bytes` is broadcast as one automaton, and the corpus is scanned once with no shuffle.
    A larger benchmark needs a second scan, in which a Bloom filter selects candidate texts. Only candidates are
    matched against the other shards, and their hits are joined back to the corpus. Both paths give the same result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    items_df = benchmark.select(
        column(item_id).cast("string").alias("id"),
        to_utf8_bytes(item_text).alias("text"),
    )
    items_df = items_df.withColumn("lot", xxhash64("id", "text"))
    items_df = Ordering(items_df, [], ["lot"]).scan(
        items_df, total=running_sum(length("text") + 1)
    )
    items_df = materialize(
        items_df.selectExpr(
            "id", "text", f"(total - length(text) - 1) DIV {shard_bytes} AS shard"
        )
    )
    *other_shards, last_shard = sorted(
        row.shard for row in items_df.select("shard").distinct().collect()
    ) or [0]

    def collect_item_words(shard: int) -> list[tuple[str, list[bytes]]]:
        rows = items_df.where(col("shard") == shard).collect()
        return [
            (row.id, bytes(row.text).translate(NORMALIZATION_TABLE).split())
            for row in rows
        ]

    def scan_shard(shard: int, texts: Column, prior_matches: Column) -> Column:
        automaton = build_automaton(collect_item_words(shard), window)
        return _make_scan_udf(
            docs_df.sparkSession.sparkContext.broadcast(tuple(automaton))
        )(texts, prior_matches)

    prior_matches = lit(None).cast(StructType.fromDDL(MATCHES_SCHEMA))
    if other_shards:
        item_words = (
            words for shard in other_shards for _, words in collect_item_words(shard)
        )
        bloom = build_bloom_filter(
            item_words,
            window,
            min(len(other_shards) * shard_bytes, MAX_BLOOM_FILTER_BYTES),
        )
        digest = sha2(to_utf8_bytes(text), 256)
        candidates_df = _filter_candidates(
            docs_df.select(digest.alias("key"), to_utf8_bytes(text).alias("text")),
            bloom,
        )
        scan_dfs = (
            candidates_df.select(
                "key", inline(array(scan_shard(shard, col("text"), prior_matches)))
            )
            for shard in other_shards
        )
        hit_dfs = [
            materialize(df.where("n_hit > 0").drop("clean_text").distinct())
            for df in scan_dfs
        ]
        array_aggs = [
            flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
        ]
        # Reuse an output column name for the matches struct to avoid overwriting any other input column.
        matches = struct(
            F.max("longest_match").alias("longest_match"), *array_aggs
        ).alias("spans")
        docs_df = join_lookup(
            docs_df,
            digest,
            materialize(reduce(DataFrame.union, hit_dfs).groupBy("key").agg(matches)),
        )
        prior_matches = col("spans")
    is_contaminated = (col("n_hit") > 0) & (
        try_divide("n_hit", "n_words") >= max_coverage
    )
    result_df = with_struct_fields(
        docs_df, scan_shard(last_shard, to_utf8_bytes(text), prior_matches)
    )
    return result_df.withColumns(
        {
            "clean_text": coalesce("clean_text", column(text)),
            "contaminated": is_contaminated,
        }
    )


def decontaminate(
    docs_df: DataFrame, benchmark: DataFrame, text: str = "text", **kwargs
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and remove matched spans from the remaining texts.

    The output has the same columns as `docs_df`. Texts with no matches, including nulls, are unchanged.
    """
    packed_df = docs_df.select(struct("*").alias("row"), column(text).alias("text"))
    clean_df = find_contamination(packed_df, benchmark, **kwargs).where(
        "NOT contaminated"
    )
    return clean_df.select(
        [
            (clean_df.clean_text if name == text else clean_df.row[name]).alias(name)
            for name in docs_df.columns
        ]
    )


def _filter_candidates(texts_df: DataFrame, bloom: BloomFilter) -> DataFrame:
    """Materialize the rows whose `text` passes the Bloom filter."""
    broadcast_bloom = texts_df.sparkSession.sparkContext.broadcast(tuple(bloom))

    def check_batch(batch: Iterator[bytes]) -> Iterator[tuple[bool]]:
        local_bloom = BloomFilter(*broadcast_bloom.value)
        return (
            (
                might_contain_window(
                    local_bloom, _iter_words(data.translate(NORMALIZATION_TABLE))
                ),
            )
            for data in batch
        )

    return stored(
        with_struct_fields(texts_df, map_texts("text", check_batch, "suspect boolean"))
        .where("suspect")
        .drop("suspect")
    )


def _iter_words(normalized: bytes) -> Iterator[bytes]:
    return chain.from_iterable(map(bytes.split, pieces(normalized)))


def _make_scan_udf(
    broadcast_automaton: Broadcast,
) -> Callable[[Column, Column], Column]:
    schema = StructType.fromDDL(SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        automaton = SuffixAutomaton(*broadcast_automaton.value)
        return pa.array(
            [
                _scan_text(automaton, *row)
                for row in zip(values(texts), values(prior_matches))
            ],
            arrow_type,
        )

    return arrow_udf(scan, schema)


def _scan_text(
    automaton: SuffixAutomaton, data: bytes, prior_matches: dict | None
) -> tuple:
    """Return a `SCAN_RESULT_SCHEMA` row for one text, merged with its `MATCHES_SCHEMA` row from earlier shards."""
    normalized = data.translate(NORMALIZATION_TABLE)
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
    is_boundary = in_word[1:] != in_word[:-1]
    n_words = np.count_nonzero(is_boundary) // 2

    spans, states, longest_match = [], set(), 0
    for start, end, state, match_length in find_matching_windows(
        automaton, _iter_words(normalized)
    ):
        _add_span(spans, start, end)
        states.add(state)
        longest_match = max(longest_match, match_length)
    item_ids = {item for state in states for item in automaton.items[state]} - {None}
    if prior_matches:
        spans = _merge_spans(
            [*spans, *[(span["start"], span["end"]) for span in prior_matches["spans"]]]
        )
        item_ids = item_ids.union(prior_matches["item_ids"])
        longest_match = max(longest_match, prior_matches["longest_match"])
    if not spans:
        return n_words, 0, 0, [], [], None

    boundaries = is_boundary.nonzero()[0]
    offsets = [
        0,
        *[
            boundaries[index]
            for start, end in spans
            for index in (2 * start, 2 * end - 1)
        ],
        len(data),
    ]
    clean_text = b"\n".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    ).decode(errors="replace")
    return (
        n_words,
        sum(end - start for start, end in spans),
        longest_match,
        sorted(item_ids),
        spans,
        clean_text,
    )


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging any overlapping or adjacent spans. Spans must be added in order of `end`."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans, key=lambda span: span[1]):
        _add_span(merged, start, end)
    return merged
