"""Tests for the compact keys that replace long trace strings. The traces are synthetic."""

import random

import pytest

from caseweave.operators.traces import build_trace_keys
from tests.helpers import to_tuples, make_event_log


def dense_ranks(values: list[str]) -> list[int]:
    return list(map(sorted(set(values)).index, values))


@pytest.mark.parametrize("block_chars", [7, 200])
def test_trace_keys_preserve_equality_and_sort_order(spark, tight_limits, block_chars):
    rng = random.Random(3)
    # With these labels, distinct traces can serialize identically, and chunks with equal event counts vary in length.
    labels = ["a", "a,a", "a b", "", "é", "😀"]
    traces = [
        ["a"] * rng.choice([0, 3, 99, 100, 101])
        + rng.choices(labels, k=rng.randint(1, 3))
        for _ in range(60)
    ]
    traces += [["a"] * 2000, ["a,a"] * 1000, ["a"] * 1999 + ["b"], [""], ["a" * 500]]
    keys = [
        key
        for *_, key in sorted(
            to_tuples(
                build_trace_keys(make_event_log(spark, {"p": traces}), block_chars)
            )
        )
    ]
    trace_strings = list(map(",".join, traces))
    assert dense_ranks(keys) == dense_ranks(trace_strings)
    assert all(
        len(key) <= block_chars + 16 * len(text) / block_chars
        for key, text in zip(keys, trace_strings)
    )
