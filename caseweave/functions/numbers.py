"""Numeric expressions shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when


def format_number(number: Column) -> Column:
    """Format a number as the shortest string that round-trips, without a trailing '.0'."""
    as_int = number.try_cast("int")
    return when(as_int == number, as_int.cast("string")).otherwise(
        number.cast("string")
    )


def rounded_mean(
    number: Column, scale: int = 2, weight: Column | None = None
) -> Column:
    """Aggregate to the optionally weighted mean, rounded half up in decimal arithmetic so ties round consistently."""
    weight = (lit(1) if weight is None else weight).cast("decimal(15,0)")
    weighted_sum = F.sum(number.cast("decimal(22,8)") * weight).cast("decimal(24,8)")
    total_weight = F.sum(when(number.isNotNull(), weight)).cast("decimal(15,0)")
    return F.round(weighted_sum / total_weight, scale).cast("double")


def total(number: Column | str) -> Column:
    """Aggregate to the sum, returning 0 for empty or all-null input."""
    return coalesce(F.sum(number), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def share_of_total(count_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return each row's share of its partition total, or null if that is 0. Use on aggregates, not raw rows."""
    return try_divide(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )
