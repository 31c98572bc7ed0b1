"""Helpers for adding output columns to DataFrames with arbitrary column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from caseweave.operators.skew import lookup_join
from caseweave.sources.storage import new_scratch_dir


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using a generator evaluates it once per row, even with a downstream filter."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *map(column, _columns_except(df, field_names)), inline(array(struct_col))
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` on `join_key` to the `key` column of a materialized lookup table, adding its other columns."""
    value_cols = [name for name in lookup_df.columns if name != "key"]
    joined_df = lookup_join(
        df.select(join_key.alias("key"), struct("*").alias("row")),
        lookup_df,
        ["key"],
        how,
    )
    return joined_df.select(
        *[col("row")[name].alias(name) for name in _columns_except(df, value_cols)],
        *value_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it as Parquet to a new shared scratch directory and reading it back."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
