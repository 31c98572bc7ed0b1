"""Tests for SimHash fingerprints and the Hamming distance index, checked against a pure Python reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from caseweave.llm.jobs import near_duplicates
from caseweave.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from caseweave.mining.graphs import find_connected_components
from caseweave.sources.tables import create_small_df
from tests.helpers import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_records,
    read_table_records,
    with_clashing_columns,
)

UINT64_MASK = (1 << 64) - 1


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join("01"[2 * bits[k::64].count("1") > len(shingles)] for k in range(64)), 2
    )


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "one two three",
        "a tied vote here",
        "far" + " " * 600_000 + "apart",
    ]
    rows = collect_records(
        make_documents(spark, texts).select(
            "doc_id", simhash_fingerprint().alias("bits"), xxhash64("text").alias("h")
        )
    )
    assert [row["bits"] & UINT64_MASK for row in rows] == list(
        map(plain_simhash, texts)
    )
    assert rows[-3]["bits"] == rows[-3]["h"]


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 256), (1, 2), (2, 256), (2, 2), (3, 2), (4, 30)]
)
def test_hamming_pairs_match_brute_force(spark, max_distance, cell_size):
    rng = random.Random(max_distance)
    fingerprints = set()
    for base in (0, UINT64_MASK, rng.getrandbits(64)):
        for flippable_bits in (range(64), range(8), range(28, 36), range(0, 64, 9)):
            fingerprints |= {
                base
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(4)))
                for _ in range(30)
            }
    signed_rows = [((value ^ 1 << 63) - (1 << 63),) for value in fingerprints]
    pairs_df = find_hamming_pairs(
        create_small_df(
            spark, [*signed_rows, *signed_rows, (None,)], "fingerprint long"
        ),
        max_distance,
        cell_size,
    )
    actual = {
        frozenset((a & UINT64_MASK, b & UINT64_MASK)) for a, b in to_tuples(pairs_df)
    }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_near_duplicate_groups_are_transitive(spark, any_limits):
    words = generate_text(700).split()
    texts = (
        [" ".join(words[k : k + 600]) for k in range(100)]
        + [generate_text(30, 1)] * 60
        + [None, "", generate_text(30, 2)]
    )
    fingerprints = list(map(plain_simhash, texts))
    groups = find_connected_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for group in groups
        for a, b in combinations(group, 2)
    )
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(
            make_documents(spark, texts), ["fingerprint", "component_id"]
        )
    )
    assert {
        row["doc_id"]: row["component_id"] for row in collect_records(groups_df)
    } == {k: min(g) for g in groups for k in g}


def test_deduplication_keeps_exactly_one_row_per_group(spark, any_limits):
    a, b, c, d = (generate_text(50, seed) for seed in range(4))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (5, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = with_clashing_columns(make_documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(2, a.upper()), (5, c), (7, b), (8, None), (None, d)]
    assert [
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    ] == expected


def test_near_duplicates_job_matches_reference(spark, small_dir):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"])
        for doc in read_table_records(small_dir, "documents")
    }
    groups = find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert sorted(to_tuples(near_duplicates(spark, small_dir))) == sorted(expected)
