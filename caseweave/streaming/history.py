"""Event history for streaming jobs, partitioned so that each batch reads only the buckets containing its cases."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright

from caseweave.operators.skew import salted_join
from caseweave.sources.storage import materialize, read_text, write_text
from caseweave.sources.versions import next_version_path

# Blocks of 4,096 consecutive case IDs are assigned to buckets round-robin, so concurrent cases span few buckets.
CASE_BLOCK_BITS = 12
N_BUCKETS = 1024
# A bucket with this many parts is compacted into one by the next batch that writes to it.
MAX_PARTS = 8


def append_to_history(
    batch_df: DataFrame, batch_id: int, folder: str, case: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the event history and return (prior events of the affected cases, new events).

    A late event can change any part of a trace, so trace-level jobs retain all events. Storing them as rows instead of
    one state value per case keeps large cases distributed across tasks. The last `case` column must be an integer.
    Each batch writes a manifest of every bucket's active parts, so replaying it after a crash creates no duplicates.
    """
    spark = batch_df.sparkSession
    bucket_col = pmod(shiftright(case[-1], CASE_BLOCK_BITS), lit(N_BUCKETS)).cast(
        "string"
    )
    new_df = materialize(batch_df)
    manifest = (
        json.loads(read_text(spark, f"{folder}/{batch_id - 1}/parts.json"))
        if batch_id
        else {}
    )
    affected_buckets = {
        bucket: manifest.get(bucket, [])
        for (bucket,) in new_df.select(bucket_col).dropna().distinct().collect()
    }
    buckets_to_compact = [
        bucket for bucket, parts in affected_buckets.items() if len(parts) >= MAX_PARTS
    ]

    version_path = next_version_path(spark, f"{folder}/{batch_id}")
    output_df = new_df.unionByName(
        _read(
            new_df,
            folder,
            [
                part
                for bucket in buckets_to_compact
                for part in affected_buckets[bucket]
            ],
        )
    )
    output_df = (
        output_df.withColumn("bucket", bucket_col)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", *case)
    )
    output_df.write.partitionBy("bucket").parquet(version_path)
    for bucket, parts in affected_buckets.items():
        manifest[bucket] = [
            *([] if bucket in buckets_to_compact else parts),
            f"{version_path.removeprefix(folder)}/bucket={bucket}",
        ]
    write_text(spark, f"{folder}/{batch_id}/parts.json", json.dumps(manifest))

    prior_parts = [part for parts in affected_buckets.values() for part in parts]
    if not prior_parts:
        return new_df.limit(0), new_df
    return (
        materialize(
            salted_join(
                _read(new_df, folder, prior_parts),
                new_df.select(*case).distinct(),
                case,
                "left_semi",
            )
        ),
        new_df,
    )


def _read(like: DataFrame, folder: str, parts: Sequence[str]) -> DataFrame:
    if not parts:
        return like.limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(
        *[folder + part for part in parts]
    )
