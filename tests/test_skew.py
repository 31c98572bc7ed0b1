"""Tests that skew-resistant operators match their naive equivalents and distribute work across partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, lag, last, lead

from caseweave.operators import ordering
from caseweave.operators.components import connected_components
from caseweave.operators.occupancy import occupancy_timeline, peak_concurrency
from caseweave.operators.percentiles import histogram, summarize_histogram
from caseweave.operators.prototypes import nearest_prototypes
from caseweave.operators.skew import find_skewed_keys, salted_join
from caseweave.operators.traces import trace_pieces
from caseweave.plans import maps
from caseweave.sources.tables import create_small_df
from tests.brute_force import edit_distance
from tests.helpers import to_tuples, assert_same_rows, make_event_log


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: about a third of the keys are 0, a sixth are null, and most rows tie on time."""
    rng = random.Random(0)
    rows = [
        (
            row_id,
            rng.choice([0, 0, None, *rng.sample(range(1, 150), 3)]),
            rng.choice([None, 1, 1, 2]),
            value,
        )
        for row_id in range(900)
        for value in [rng.choice([None] * 9 + [rng.randint(-9, 9)])]
    ]
    return create_small_df(spark, rows, "id long, key long, time int, value int")


@pytest.mark.parametrize("keys", [["key"], []])
def test_segmented_measures_match_native_window_functions(lopsided, tight_limits, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("time"), "id")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    native_exprs = {
        "running_sum": F.sum(value).over(window),
        "group_sum": F.sum(value).over(Window.partitionBy(*keys)),
        "group_min": F.min(value).over(Window.partitionBy(*keys)),
        "earlier_max": F.max(value).over(before),
        "last_known": last(value, ignorenulls=True).over(before),
        "next_known": first(value, ignorenulls=True).over(after),
        "previous": lag(value).over(window),
        "following": lead(value).over(window),
    }
    order = ordering.Ordering(lopsided, keys, ["time", "id"])
    measures = {name: getattr(ordering, name)(value) for name in native_exprs}
    assert order.heavy
    for df in (lopsided, lopsided.where("id < 60 OR id > 800")):
        assert_same_rows(
            order.scan(df, **measures), to_tuples(df.withColumns(native_exprs))
        )


def test_skewed_key_is_segmented_at_default_threshold(spark):
    df = spark.range(600_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 15) AS key", "0 AS time"
    )
    order = ordering.Ordering(df, ["key"], ["time", "id"])
    assert list(order.heavy.rows_by_hash.values()) == [pytest.approx(200_000, rel=0.2)]
    max_rows = (
        order._with_segments(df)
        .groupBy("key", ordering.SEGMENT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows < 30_000
    assert not find_skewed_keys(df.where("key >= 0"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, tight_limits, how):
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, label string"
    )
    salted_df = salted_join(lopsided, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(salted_df, to_tuples(lopsided.join(lookup_df, "key", how)))


def test_long_traces_are_split_into_bounded_chunks(spark, tight_limits):
    trace = random.Random(0).choices("abc", k=500)
    chunks = (
        trace_pieces(make_event_log(spark, {"p": [trace]})).orderBy("piece").collect()
    )
    assert [activity for chunk in chunks for activity in chunk.activities] == trace
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert max(len(chunk.activities) for chunk in chunks) <= 25


@pytest.mark.parametrize("longest_prototype", [9, 40])
def test_edit_distances_are_exact_for_chunked_traces(
    spark, tight_limits, longest_prototype
):
    rng = random.Random(0)
    prototypes = [
        rng.choices("abcd", k=length) for length in (2, 6, 8, longest_prototype)
    ]
    traces = [
        prototype
        for index, prototype in enumerate(prototypes)
        for _ in range(6 - index)
    ]
    traces += [
        rng.choices(rng.choice(["abcdx", "aaaab"]), k=rng.randint(5, 30))
        for _ in range(60)
    ]
    expected = [
        (
            "p",
            case_id,
            *min(
                (edit_distance(trace, other), rank)
                for rank, other in enumerate(prototypes, start=1)
            )[::-1],
        )
        for case_id, trace in enumerate(traces)
    ]
    assert_same_rows(
        nearest_prototypes(make_event_log(spark, {"p": traces}), len(prototypes)),
        expected,
    )


def test_percentiles_are_exact_for_dense_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        "close": rng.normal(1_000, 10, 5_000),
        "signed": rng.standard_cauchy(2_001),
        "tied": rng.integers(0, 4, 1_000).astype(float),
        "pair": np.array([1.0, 1e9]),
        None: np.array([7.0]),
    }
    quantiles = {
        f"p{index}": q for index, q in enumerate([0.0, 0.25, 0.5, 0.9, 0.999, 1.0])
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    summary_df = summarize_histogram(
        histogram(create_small_df(spark, rows, "name string, x double"), "x", ["name"]),
        ["name"],
        quantiles,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(summary_df, expected)


def test_peak_concurrency_handles_zero_length_and_very_long_intervals(
    spark, any_limits
):
    rng = random.Random(0)
    rows = [
        (
            case_id,
            rng.choice([0, 4_096, rng.randrange(-(10**start_exp), 10**start_exp)]),
            rng.randrange(10**length_exp),
        )
        for case_id in range(400)
        for start_exp, length_exp in [(rng.randint(1, 9), rng.randint(0, 10))]
    ]
    intervals_df = create_small_df(
        spark, rows, "case_id long, start long, length long"
    ).selectExpr(
        "case_id",
        "timestamp_ntz'2024-01-01' + CAST(start AS INTERVAL SECOND) AS arrival",
        "timestamp_ntz'2024-01-01' + CAST(start + length AS INTERVAL SECOND) AS departure",
    )
    timeline = to_tuples(
        occupancy_timeline(intervals_df, ["case_id"]).select("ts", "occupancy")
    )
    expected = [
        (
            case_id,
            max(occupancy for ts, occupancy in timeline if arrival <= ts <= departure),
        )
        for case_id, arrival, departure in to_tuples(intervals_df)
    ]
    assert_same_rows(peak_concurrency(intervals_df, ["case_id"]), expected)


def test_connected_components_on_chain_star_and_pair_graphs(spark, any_limits):
    chain = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_000, leaf) for leaf in range(1_001, 1_200)],
        (2_000, 2_001),
        (2_001, 2_000),
    ]
    labels = to_tuples(
        connected_components(create_small_df(spark, edges, "a long, b long"))
    )
    assert sorted(Counter(component for _, component in labels).values()) == [
        2,
        200,
        400,
    ]
    assert all(node // 1_000 == component // 1_000 for node, component in labels)


def test_process_map_uses_single_scan_with_column_pruning(spark, small_dir, capsys):
    result_df = maps.process_map(spark, small_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<event_id:bigint,stay_id:bigint,timestamps:string,activity:string>"
        in final_plan
    )
