"""Exact percentiles for arbitrarily large groups.

Spark's `percentile` buffers every distinct value of a group in one task. A percentile only depends on the
values adjacent to its rank, so all other values are first replaced with the minimum of a narrow bucket. This
preserves ranks and leaves only a few thousand distinct values per group.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    nanvl,
    percentile,
    rint,
    signum,
    try_divide,
    when,
)

from caseweave.functions.numbers import total

# Buckets are logarithmic; each spans about 0.4% of its values' magnitude.
BUCKETS_PER_LOG_UNIT = 256


def histogram(
    df: DataFrame,
    value_col: Column | str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct `value`, including null, with its total `weight` (row count by default)."""
    value_col = col(value_col) if isinstance(value_col, str) else value_col
    total_weight = count("*") if weight is None else F.sum(weight)
    return df.groupBy(*by, value_col.alias("value")).agg(total_weight.alias("weight"))


def weighted_count_if(condition: Column) -> Column:
    """Return a histogram aggregate for the weighted count of values that satisfy the condition."""
    return total(when(condition, col("weight")))


def non_null_count() -> Column:
    """Return a histogram aggregate for the count of non-null values."""
    return weighted_count_if(col("value").isNotNull())


def non_null_mean() -> Column:
    """Return a histogram aggregate for the mean of non-null values."""
    return try_divide(
        F.sum(col("value").cast("double") * col("weight")), non_null_count()
    )


def summarize_histogram(
    histogram_df: DataFrame,
    by: Sequence[str],
    percentiles: dict[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute the given aggregates, followed by the named percentiles, for each group of a `histogram`.

    Percentiles use linear interpolation, ignore nulls and are null for a group with no values.
    """
    value = nanvl(col("value").cast("double"), lit(float("inf")))
    bucketed_df = histogram_df.withColumn(
        "_bucket", rint(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    )
    join_keys = [*by, "_bucket"]
    bucket_minimums = _non_target_bucket_minimums(
        bucketed_df, by, list(percentiles.values())
    )
    bucket_minimums = bucket_minimums.select(
        *[col(name).alias(f"_of_{name}") for name in join_keys], "_floor"
    )
    quantized_value = coalesce("_floor", "value")
    return (
        bucketed_df.join(
            bucket_minimums,
            [col(name).eqNullSafe(col(f"_of_{name}")) for name in join_keys],
            "left",
        )
        .groupBy(*by)
        .agg(
            *aggregates,
            *[
                percentile(quantized_value, q, col("weight")).alias(name)
                for name, q in percentiles.items()
            ],
        )
    )


def _non_target_bucket_minimums(
    bucketed_df: DataFrame, by: Sequence[str], quantiles: list[float]
) -> DataFrame:
    """Return the minimum of each bucket that contains no rank adjacent to a requested percentile."""
    window = Window.partitionBy(*by)
    buckets = bucketed_df.groupBy(*by, "_bucket").agg(
        F.min("value").alias("_floor"), non_null_count().alias("_n")
    )
    cumulative_count = F.sum("_n").over(window.orderBy("_bucket"))
    target_ranks = [(F.sum("_n").over(window) - 1) * q for q in quantiles]
    is_target = reduce(
        or_,
        [
            rank.between(cumulative_count - col("_n") - 1, cumulative_count)
            for rank in target_ranks
        ],
    )
    return buckets.withColumn("_wanted", is_target).where(~col("_wanted"))


def percentile_threshold(
    df: DataFrame, value_col: str, quantile: float = 0.75, weight: str | None = None
) -> int | None:
    """Return the interpolated percentile of a column, rounded down, or None if it has no values."""
    summary = summarize_histogram(
        histogram(df, value_col, weight=weight), [], {"threshold": quantile}
    )
    return summary.select(floor("threshold")).first()[0]
