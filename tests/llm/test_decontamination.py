"""Tests for the suffix automaton and decontamination, checked against a brute-force sliding-window search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseweave.llm.decontamination import decontaminate, find_contamination
from caseweave.llm.jobs import benchmark_contamination
from caseweave.llm.jobs_sql import BENCHMARK_CONTAMINATION
from caseweave.llm.suffix_automaton import build_automaton, find_matching_windows
from caseweave.llm.window_screen import build_bloom_filter, might_contain_window
from caseweave.sources.tables import create_small_df
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    generate_text,
    collect_records,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_occurrences(
    items: list[str], text: str, window: int
) -> set[tuple[int, int, int]]:
    """Return (start, end, item_id) for each matching window, treating each character as a word."""
    item_windows = [
        (item_id, item, min(window, len(item)))
        for item_id, item in enumerate(items)
        if item
    ]
    return {
        (k, k + n, item_id)
        for item_id, item, n in item_windows
        for k in range(len(text) - n + 1)
        if text[k : k + n] in item
    }


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_every_window_and_longest_match(items, text, window):
    automaton = build_automaton(list(enumerate(items)), window)
    matches = list(find_matching_windows(automaton, text))
    occurrences = {
        (start, end, item_id)
        for start, end, state, _ in matches
        for item_id in automaton.items[state]
    }
    assert occurrences == reference_occurrences(items, text, window)
    for _, end, _, match_length in matches:
        assert match_length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=12),
    st.integers(1, 5),
)
def test_bloom_filter_has_no_false_negatives(items, text, window):
    bloom_filter = build_bloom_filter(
        [list(map(str.encode, item)) for item in items], window, 200
    )
    assert might_contain_window(
        bloom_filter, map(str.encode, text)
    ) or not reference_occurrences(items, text, window)


def test_bloom_filter_has_low_false_positive_rate():
    items = [generate_text(60, seed).encode() for seed in range(300)]
    bloom_filter = build_bloom_filter(map(bytes.split, items), 13, sum(map(len, items)))
    assert (
        sum(
            might_contain_window(
                bloom_filter, generate_text(500, seed).encode().split()
            )
            for seed in range(300, 600)
        )
        <= 3
    )


def test_corpus_is_scanned_twice_regardless_of_shard_count(spark):
    items = [generate_text(20, 100 + item_id) for item_id in range(6)]
    docs = make_documents(
        spark,
        [
            *[f"{generate_text(30)} {item}" for item in items],
            *[generate_text(50, seed) for seed in range(14)],
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    benchmark = create_small_df(spark, enumerate(items), ITEMS_SCHEMA)
    rows = collect_records(
        find_contamination(
            docs.mapInArrow(count_rows, docs.schema), benchmark, shard_bytes=80
        )
    )
    assert [row["item_ids"] for row in rows] == [
        [str(item_id)] for item_id in range(6)
    ] + [[]] * 14
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize("shard_bytes", [60, 1 << 20])
def test_results_are_independent_of_shard_count(spark, shard_bytes):
    rng = random.Random(5)
    items = [
        "".join(rng.choices("abc", k=n)) for n in (0, 3, 5, 9, 14, 9, 20, 6, 4, 7, 7, 8)
    ]
    texts = ["".join(rng.choices("abcd", k=n)) for n in range(60)] * 2
    benchmark = create_small_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    docs = make_documents(spark, [", ".join(text).upper() for text in texts])
    for row, text in zip(
        collect_records(
            find_contamination(docs, benchmark, 4, shard_bytes=shard_bytes)
        ),
        texts,
        strict=True,
    ):
        occurrences = reference_occurrences(items, text, 4)
        matched_positions = sorted(
            {k for start, end, _ in occurrences for k in range(start, end)}
        )
        assert (row["n_words"], row["n_hit"]) == (len(text), len(matched_positions))
        assert [
            k for span in row["spans"] for k in range(span["start"], span["end"])
        ] == matched_positions
        assert row["item_ids"] == sorted({str(item_id) for *_, item_id in occurrences})
        remaining_letters = [
            letter
            for k, letter in enumerate(text.upper())
            if k not in matched_positions
        ]
        assert list(filter(str.isalpha, row["clean_text"])) == remaining_letters


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(spark):
    passage = " ".join(f"frage{k}ä" for k in range(15))
    benchmark = create_small_df(
        spark,
        [(1, passage), (1, passage), (None, "lone riddle"), (3, None)],
        ITEMS_SCHEMA,
    )
    texts = [
        f"{generate_text(285)} {passage}",
        f"{generate_text(286)} ({passage})",
        f"{LONG_TEXT} Lone-Riddle!",
        None,
        "",
        "a riddle",
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts), ["n_hit", "contaminated"]
    )
    decontaminated = decontaminate(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    assert [row["text"] for row in collect_records(decontaminated)] == [
        f"{generate_text(286)} (\n)",
        f"{LONG_TEXT} \n!",
        *texts[3:],
    ]
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_job_matches_reference_sql(spark, small_dir):
    result = benchmark_contamination(spark, small_dir)
    assert_matches_sql(result, small_dir, BENCHMARK_CONTAMINATION)
    assert result.where("contaminated").count() > 0
