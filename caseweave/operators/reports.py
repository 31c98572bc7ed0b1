"""Helpers for combining DataFrames with different schemas."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def merge_reports(reports: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge reports that have one row per key, taking the maximum when several provide the same column."""
    combined_df = union_all(reports)
    return combined_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in combined_df.columns if name not in keys]
    )
