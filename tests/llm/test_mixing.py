"""Tests for source mixing, checked against a reference that sorts documents by hash."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from caseweave.llm.jobs import source_mix
from caseweave.llm.mixing import (
    assign_cyclic_weights,
    apply_mix,
    plan_mix,
    with_copy_counts,
)
from caseweave.sources.tables import create_small_df
from tests.helpers import to_tuples
from tests.llm.corpora import collect_records, read_table_records, with_clashing_columns

SIZES_SCHEMA = "doc_id long, source string, size long"


def make_weights(spark, pairs):
    return create_small_df(spark, pairs, "source string, weight double")


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = create_small_df(
        spark,
        [(k, source, 1) for k, source in enumerate(["b", None, "B", "é", "a", "b"])],
        SIZES_SCHEMA,
    )
    assert dict(to_tuples(assign_cyclic_weights(docs, (1, 2, 3)))) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_thresholds_match_hash_sort_and_smaller_mix_is_subset_of_larger(
    spark, any_limits
):
    rng = random.Random(3)
    rows = [
        (k, rng.choice(["hot"] * 8 + ["mid", None]), rng.randrange(1, 200))
        for k in range(6000)
    ]
    rows += [
        (6000, "rare", 50),
        (6001, "empty", 0),
        (6002, "mid", None),
        (6003, "unweighted", 9),
    ]
    docs = create_small_df(spark, rows, SIZES_SCHEMA)
    weights = make_weights(
        spark,
        [("hot", 3), ("mid", 4), (None, 0.5), (None, 0.5), ("rare", 3), ("empty", 1)],
    )
    plan = plan_mix(docs, weights, budgets=(0.2, 1.0))
    hashed = docs.withColumn("lot", shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1))
    small_mix, large_mix = (
        collect_records(with_copy_counts(hashed, plan, budget), by="lot")
        for budget in (0.2, 1.0)
    )
    assert all(
        a["copies"] <= b["copies"] <= 3
        for a, b in zip(small_mix, large_mix, strict=True)
    )

    total_size = sum(size or 0 for *_, size in rows)
    mid_size = sum(size or 0 for _, source, size in rows if source == "mid")
    size_per_weight = (total_size - 3 * mid_size - 150) / 4
    expected = {
        "hot": 3 * size_per_weight,
        None: size_per_weight,
        "mid": 3 * mid_size,
        "rare": 150,
        "empty": 0,
        "unweighted": 0,
    }
    assert {row["source"]: row["target"] for row in large_mix} == pytest.approx(
        expected
    )
    for result in (small_mix, large_mix):
        cumulative_size = Counter()
        for row in [row for row in result if row["size"]]:
            epochs, remainder = divmod(row["target"], row["source_size"])
            assert row["copies"] == epochs + (
                cumulative_size[row["source"]] + row["size"] / 2 <= remainder
            )
            cumulative_size[row["source"]] += row["size"]


def test_samples_duplicate_and_null_ids_together_and_preserves_other_columns(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "b", 15), (None, "b", 15)]
    docs = with_clashing_columns(
        create_small_df(spark, rows, SIZES_SCHEMA),
        ["epochs", "threshold", "seed", "copies"],
    )
    mixed = collect_records(
        apply_mix(docs, plan_mix(docs, make_weights(spark, [("a", 1), ("b", 1)])))
    )
    assert Counter((row["doc_id"], row["epoch"]) for row in mixed) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 2,
    }
    assert all(
        row[name] == name
        for row in mixed
        for name in ("key", "a.b", "epochs", "threshold", "seed")
    )


def test_handles_empty_input(spark):
    docs = create_small_df(spark, [], SIZES_SCHEMA)
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1, 2)))).count()
        == 0
    )


def test_job_meets_each_target_within_half_max_document_size(spark, small_dir):
    rows = collect_records(source_mix(spark, small_dir))
    docs = read_table_records(small_dir, "documents")
    assert [row["size"] for row in rows] == [
        len((doc["text"] or "").encode().split()) for doc in docs
    ]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
