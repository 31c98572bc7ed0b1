"""Skewed key detection and skew-aware joins and aggregations.

Placeholder ids and never-closed cases can account for a large share of a table. Adaptive query execution (AQE) does
not split a skewed key when the other side of the join is an aggregate on the same key, which is the usual plan here,
so these joins salt the key explicitly. For tables without skew, the only overhead is one narrow, sampled scan.
That scan also estimates the row count, so that larger tables get more partitions instead of larger ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from caseweave.operators.reports import union_all
from caseweave.sources.storage import get_file_size

SKEW_THRESHOLD_SETTING = "spark.caseweave.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD = 20_000
BROADCAST_BYTES_SETTING = "spark.caseweave.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
TASK_ROWS_SETTING = "spark.caseweave.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Expected sample size for a key at the skew threshold. A key twice that large is missed with probability 10^-8.
SAMPLES_AT_SKEW_THRESHOLD = 50
SPLITS_PER_TASK = 4
MAX_SPLITS = 16_384
ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def required_partition_count(spark: SparkSession, n_rows: float) -> int | None:
    """Return the partition count that keeps `n_rows` within the task row limit, or None if Spark's default suffices.

    AQE coalesces partitions by compressed size and never adds any. The count grows by doubling, so that similar
    size estimates for one table yield the same count and can share a shuffle.
    """
    min_partitions = n_rows / get_task_row_limit(spark)
    if min_partitions <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return None
    n_tasks = target_task_count(spark)
    return n_tasks << max(0, math.ceil(math.log2(min_partitions / n_tasks)))


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition by `keys` ahead of a join, window or aggregation over `n_rows`. Small tables are returned unchanged.

    This replaces that operation's own shuffle, and Spark optimizes it away if the partitioning already matches.
    """
    n_partitions = required_partition_count(rows.sparkSession, n_rows)
    return rows.repartition(n_partitions, *keys) if n_partitions and keys else rows


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan reads only a few small files, each possibly a single row group."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    is_small = (
        0 < len(files) < n_cores
        and sum(get_file_size(spark, path) for path in files) <= ROW_GROUP_BYTES
    )
    return rows.repartition(n_cores) if is_small else rows


def _key_hash_sql(key_types: dict[str, str]) -> str:
    key_exprs = [f"CAST(`{name}` AS {dtype})" for name, dtype in key_types.items()]
    return f"xxhash64({', '.join(['0', *key_exprs])})"


@dataclass(frozen=True)
class SkewedKeys:
    """The most skewed keys (up to `MAX_SPLITS`) of a table of about `n_rows`. Falsy if none exceeds the threshold."""

    key_types: dict[str, str]
    rows_by_hash: dict[int, float]
    rows_per_part: float
    n_rows: float

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def key_hash(self) -> Column:
        """Return the hash of a row's key, as used in `rows_by_hash`."""
        return F.expr(_key_hash_sql(self.key_types))

    def holds_row(self) -> Column:
        """Return a predicate that matches rows with a skewed key."""
        return F.expr(
            f"{_key_hash_sql(self.key_types)} IN ({', '.join(map(str, self.rows_by_hash))})"
        )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Estimate from a sample which keys exceed the skew threshold. With no `keys`, the whole table counts as one key.

    The number of keys returned is capped by cluster size. Any omitted key has fewer rows than every returned key, so
    it accounts for less than one task's share of the rows.
    """
    sample_fraction = min(
        1.0, SAMPLES_AT_SKEW_THRESHOLD / get_skew_threshold(rows.sparkSession)
    )
    return _collect_top_keys(
        rows.select(*keys).sample(sample_fraction, seed=0),
        keys,
        F.count("*"),
        sample_fraction,
    )


def skewed_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find skewed keys from an existing `count` by `keys` or a finer grain, without rescanning the source table."""
    return _collect_top_keys(counts, keys, F.sum("count"), 1.0)


def _collect_top_keys(
    rows: DataFrame, keys: Sequence[str], count_expr: Column, sample_fraction: float
) -> SkewedKeys:
    """Collect the largest keys above the skew threshold. `count_expr` counts a `sample_fraction` of each key's rows."""
    spark = rows.sparkSession
    threshold = get_skew_threshold(spark)
    max_splits = min(SPLITS_PER_TASK * target_task_count(spark), MAX_SPLITS)
    dtypes = dict(rows.dtypes)
    key_types = {name: dtypes[name] for name in keys}
    # The rollup row with a null hash holds the grand total.
    top_keys = (
        rows.withColumn("_key_hash", F.expr(_key_hash_sql(key_types)))
        .rollup("_key_hash")
        .agg(count_expr.alias("count"))
        .where(
            col("count")
            > when(col("_key_hash").isNull(), 0).otherwise(threshold * sample_fraction)
        )
        .orderBy(desc("count"), "_key_hash")
        .limit(max_splits + 1)
        .collect()
    )
    rows_by_hash = {key_hash: count / sample_fraction for key_hash, count in top_keys}
    total_rows = rows_by_hash.pop(None, 0.0)
    skewed_rows = sum(rows_by_hash.values())
    split_size = min(
        skewed_rows / max_splits, get_task_row_limit(spark) / SPLITS_PER_TASK
    )
    return SkewedKeys(
        key_types,
        rows_by_hash,
        max(threshold / 2, split_size, skewed_rows / MAX_SPLITS),
        total_rows,
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], heavy: SkewedKeys, *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality keys that mostly have few rows, using `repartition_if_large` to bound task size.

    In a large table, only the skewed keys are partially aggregated before the shuffle, which scans `rows` once more.
    """
    subsets = [repartition_if_large(rows, keys, heavy.n_rows)]
    if heavy and required_partition_count(rows.sparkSession, heavy.n_rows):
        subsets = [
            repartition_if_large(rows.where(~heavy.holds_row()), keys, heavy.n_rows),
            rows.where(heavy.holds_row()),
        ]
    return union_all(subset.groupBy(*keys).agg(*aggregates) for subset in subsets)


def sort_merge_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_rows: float,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join after `repartition_if_large`. It spills instead of failing, and later windows reuse its shuffle."""
    rows, lookup = (repartition_if_large(side, keys, n_rows) for side in (rows, lookup))
    return rows.join(lookup.hint("merge"), list(keys), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: SkewedKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per key but may be too large to broadcast.

    Rows with a skewed key are salted by input partition id and the `spread_by` columns, and only the lookup rows
    for those keys are replicated. The salt is deterministic across task retries. `how` must be 'inner', 'left',
    'left_semi' or 'left_anti'. Pass `heavy` if the skewed keys are already known, to skip the sampled scan.
    """
    heavy = find_skewed_keys(rows, keys) if heavy is None else heavy
    if not heavy:
        return sort_merge_join(rows, lookup, keys, heavy.n_rows, how)
    n_salts = math.ceil(max(heavy.rows_by_hash.values()) / heavy.rows_per_part)
    salts_per_key = when(heavy.holds_row(), n_salts).otherwise(1)
    rows = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *spread_by), salts_per_key)
    )
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1)))
    return sort_merge_join(rows, lookup, [*keys, "_salt"], heavy.n_rows, how).drop(
        "_salt"
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the table's estimated in-memory size is within the broadcast limit. Scans the table once."""
    max_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    fixed_bytes = f"{8 * (len(lookup.columns) + 2)}L"
    varlen_exprs = [
        f"`{name}`" for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]
    varlen_exprs += [
        f"to_json(`{name}`)"
        for name, dtype in lookup.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    row_bytes = " + ".join(
        [fixed_bytes, *[f"coalesce(octet_length({expr}), 0)" for expr in varlen_exprs]]
    )
    total_bytes = lookup.selectExpr(f"sum({row_bytes})").first()[0]
    return (total_bytes or 0) <= max_bytes


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Broadcast `lookup` if it fits, otherwise use a salted join. `lookup` should be cheap to scan for the size check."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, heavy)
