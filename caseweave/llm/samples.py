"""Deterministic, size-limited sampling of training data without shuffling the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from caseweave.llm.frames import column
from caseweave.llm.texts import to_utf8_bytes
from caseweave.sources.storage import materialize

NUM_HASH_BUCKETS = 1 << 53


def sample_by_hash(candidates: DataFrame, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest `id` hashes. Rows with a null id are excluded."""
    candidates = candidates.where("id IS NOT NULL")
    hash_bucket = pmod(xxhash64("id"), lit(NUM_HASH_BUCKETS))
    # Pre-filter with a loose threshold so the top-k sort gets few rows regardless of the partition count.
    fraction = min(1.0, (2 * max_rows + 100) / max(candidates.count(), 1))
    return (
        candidates.where(hash_bucket < int(fraction * NUM_HASH_BUCKETS))
        .orderBy(hash_bucket, *candidates.columns)
        .limit(max_rows)
    )


def fetch_texts(docs: DataFrame, sample: DataFrame, id: str, text: str) -> DataFrame:
    """Join each sampled row to its document's `text` as bytes and materialize the result.

    The sample is size-limited, so it is broadcast. Ids missing from `docs` are dropped. If an id has multiple texts,
    the first in byte order is kept.
    """
    matched = docs.select(
        column(id).alias("id"), to_utf8_bytes(text).alias("text")
    ).join(broadcast(sample), "id")
    return materialize(
        matched.groupBy(*sample.columns).agg(F.min("text").alias("text"))
    )
