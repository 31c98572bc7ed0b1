"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from caseweave.llm.frames import join_lookup, column
from caseweave.llm.texts import map_texts, pieces
from caseweave.operators.components import connected_components, relabel_nodes
from caseweave.operators.skew import lookup_join
from caseweave.sources.storage import materialize

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
SEED = 42
# Maximum number of fingerprints compared with one probe. Larger buckets are re-indexed on their remaining bits.
MAX_BUCKET_SIZE = 256


def simhash_fingerprint(text: str = "text", shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute the 64-bit SimHash of a text column. A bit is set if it is set in most of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than `shingle_size` words is
    a single shingle. A text that is null or has no words has fingerprint 0.
    """

    def compute_fingerprints(texts: Iterator[bytes]) -> Iterator[tuple[int]]:
        return ((_simhash(data, shingle_size),) for data in texts)

    return map_texts(text, compute_fingerprints, "fingerprint long")["fingerprint"]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every pair `(a, b)` of distinct `fingerprint` values within Hamming distance `max_distance`, at least once.

    Each value is indexed in two tables, keyed by its upper and lower half. Values within distance d differ by at most
    d // 2 bits in the upper half or at most (d - 1) // 2 bits in the lower half. Each value therefore probes those small
    Hamming balls around its halves, and candidates are verified against the full distance. Buckets (the `cell` column)
    with more than `max_bucket_size` entries are split recursively on their remaining bits, without losing any pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "Hamming balls are small enough to list only for distances from 0 to 7"
        )
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    entries = distinct.selectExpr("0L AS cell", "0 AS shift", "fingerprint AS a")
    probes = distinct.selectExpr(
        "0L AS cell", "0 AS shift", "fingerprint AS b", f"{max_distance} AS allowance"
    )
    # Pairs that match without a bit flip appear in both orders, so keep only a < b for those.
    match_condition = f"bit_count(a ^ b) BETWEEN 1 AND {max_distance} AND (allowance < {max_distance} OR a < b)"
    pairs = []
    for width in (32, 16, 8):
        entries, probes = _expand_index_entries(entries, width), _expand_probes(
            probes, width, max_distance
        )
        oversized_buckets = materialize(
            entries.groupBy("cell")
            .count()
            .where(col("count") > max_bucket_size)
            .select("cell")
        )
        is_last_level = width == 8 or not oversized_buckets.count()
        joinable_entries = (
            entries
            if is_last_level
            else lookup_join(entries, oversized_buckets, ["cell"], "left_anti")
        )
        pairs.append(
            probes.join(joinable_entries.drop("shift"), "cell")
            .where(match_condition)
            .select("a", "b")
        )
        if is_last_level:
            break
        entries, probes = (
            materialize(lookup_join(df, oversized_buckets, ["cell"], "left_semi"))
            for df in (entries, probes)
        )
    return reduce(DataFrame.union, pairs)


def find_near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Other columns are dropped. Fingerprints are deduplicated before the search, so a group of exact duplicates can be
    any size. Texts without words are matched like any others. `component_id` is null only if all ids in the group are.
    """
    fingerprints = materialize(
        docs.select(
            column(id).alias("id"),
            simhash_fingerprint(text, shingle_size).alias("fingerprint"),
        )
    )
    labels = connected_components(find_hamming_pairs(fingerprints, max_distance))
    members = materialize(
        relabel_nodes(
            fingerprints.withColumn("component", col("fingerprint")),
            ["component"],
            labels,
        )
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("n_rows")
    )
    # Most documents are singletons, so only multi-row groups need an entry in the lookup table.
    groups = materialize(groups.where("n_rows > 1").drop("n_rows"))
    return lookup_join(members, groups, ["component"], "left").select(
        col("id").alias(id),
        "fingerprint",
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the minimum id is kept, with nulls last. Ties are broken deterministically by row content.
    """
    key = struct(
        column(id).isNull().alias("no_id"),
        column(id).alias("id"),
        xxhash64(column(text)).alias("digest"),
    )
    keyed_docs = docs.select(key.alias("key"), column(text).alias("text"))
    groups = find_near_duplicate_groups(
        keyed_docs, "key", "text", shingle_size, max_distance
    )
    key_counts = groups.groupBy(
        "key", (col("key") == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT stays OR count > 1"))
    unique_docs = join_lookup(docs, key, duplicate_keys.select("key"), "left_anti")
    tied_docs = join_lookup(
        docs, key, duplicate_keys.where("stays").select("key"), "left_semi"
    )
    tied_rows = tied_docs.select(key.alias("key"), struct("*").alias("row"))
    return unique_docs.union(
        tied_rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _count_set_bits(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    return (
        np.unpackbits(np.frombuffer(digests, np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )


def _simhash(data: bytes, shingle_size: int) -> int:
    bit_counts, n_words, words = 0, 0, []
    for chunk in pieces(data):
        # On bytes, lower() and split() only handle ASCII letters and whitespace.
        chunk_words = chunk.lower().split()
        words = words[max(len(words) - shingle_size + 1, 0) :] + chunk_words
        bit_counts += _count_set_bits(
            zip(*[words[start:] for start in range(shingle_size)])
        )
        n_words += len(chunk_words)
    if 0 < n_words < shingle_size:
        bit_counts = _count_set_bits([words])
    n_shingles = max(n_words - shingle_size + 1, 1)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "big", signed=True
    )


def _extract_half_bits(col_name: str, width: int) -> Column:
    """Extract the upper (`upper` = 1) or lower (`upper` = 0) half of the unindexed bits, which start at `shift`."""
    return expr(
        f"shiftrightunsigned({col_name}, shift + upper * {width}) & {(1 << width) - 1}L"
    )


def _refine_bucket(width: int, half_bits: Column) -> list[Column]:
    """Return the sub-bucket key for this half and the offset of the other half. Hash collisions only add candidates."""
    return [
        xxhash64("cell", "upper", half_bits).alias("cell"),
        expr(f"shift + (1 - upper) * {width} AS shift"),
    ]


def _expand_index_entries(entries: DataFrame, width: int) -> DataFrame:
    return entries.withColumn("upper", explode(lit([0, 1]))).select(
        *_refine_bucket(width, _extract_half_bits("a", width)), "a"
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each half of a probe into the bit-flipped variants needed to cover its remaining distance, `allowance`."""
    radii = range(max_distance // 2 + 1)
    masks_by_distance = [
        [sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)]
        for radius in radii
    ]
    hamming_balls = from_json(
        lit(str([sum(masks_by_distance[: radius + 1], []) for radius in radii])),
        "array<array<long>>",
    )
    halves = probes.withColumn("upper", explode(lit([0, 1])))
    variants = halves.withColumn(
        "flip",
        explode(get(hamming_balls, expr("shiftright(allowance - 1 + upper, 1)"))),
    )
    original_bits = _extract_half_bits("b", width)
    flipped_bits = original_bits.bitwiseXOR(col("flip"))
    # Matches are symmetric until a bit has been flipped, so only the higher value needs to probe for the lower.
    required_probes = variants.where(
        (col("allowance") < max_distance) | (flipped_bits <= original_bits)
    )
    return required_probes.select(
        *_refine_bucket(width, flipped_bits),
        "b",
        expr("allowance - bit_count(flip) AS allowance"),
    )
