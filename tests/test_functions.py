"""Tests for the column expression helpers."""

import datetime
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from caseweave.functions.cohorts import (
    classify_acuity,
    classify_length_of_stay,
    classify_zone,
)
from caseweave.functions.numbers import format_number, rounded_mean
from caseweave.functions.times import (
    elapsed_time,
    floor_timestamp,
    format_timestamp,
    pad_date_only,
    parse_timestamp,
    add_seconds,
)
from caseweave.sources.tables import create_small_df
from tests.helpers import to_tuples


def evaluate(spark, dtype: str, values: list, expression) -> list:
    """Evaluate an expression on a column `x` containing `values` and collect the results."""
    return [
        result
        for (result,) in to_tuples(
            create_small_df(spark, zip(values), f"x {dtype}").select(expression)
        )
    ]


def read_time(text: str) -> datetime.datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        return None
    try:
        return datetime.datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


def test_parse_timestamp_accepts_only_date_and_datetime_formats(spark):
    rng = random.Random(0)
    texts = [
        "0000-01-01",
        "0001-01-01",
        "9999-12-31 23:59:59",
        "2023-02-29",
        "2024-01-01 23:59:60",
        "2024-1-1 1",
    ]
    # Fuzz valid timestamps by corrupting up to three characters.
    for _ in range(100_000):
        chars = list(
            rng.choice(["2024-02-29", "2024-03-10 02:30:00", "0001-11-11 11:11:11"])
        )
        for _ in range(rng.randint(0, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"01249 -:.+TZ\t\né٣", "", "00"]
            )
        texts.append("".join(chars))
    assert evaluate(spark, "string", texts, parse_timestamp("x")) == list(
        map(read_time, texts)
    )


def test_strict_parsing_allows_null_and_raises_on_malformed_input(spark):
    strict_expr = parse_timestamp("x", strict=True)
    assert evaluate(spark, "string", [None, "2024-01-02"], strict_expr) == [
        None,
        datetime.datetime(2024, 1, 2),
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable time: 2024"):
        create_small_df(spark, [("2024",)], "x string").select(strict_expr).collect()


def test_pads_only_date_only_strings(spark):
    texts = ["2024-01-02", "2024-01-02 03:04:05", "2024-01-02\n", None]
    assert evaluate(spark, "string", texts, pad_date_only(col("x"))) == [
        "2024-01-02 00:00:00",
        *texts[1:],
    ]


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        datetime.datetime(2024, 3, 10, 1, 59, 59, 500_000),
        datetime.datetime(1969, 12, 31, 23, 50),
    ]
    x = col("x")

    def evaluate_formatted(ts_col) -> list[str]:
        return evaluate(spark, "timestamp_ntz", timestamps, format_timestamp(ts_col))

    assert evaluate_formatted(add_seconds(x, 1)) == [
        "2024-03-10 02:00:00",
        "1969-12-31 23:50:01",
    ]
    assert evaluate_formatted(floor_timestamp(x, 900)) == [
        "2024-03-10 01:45:00",
        "1969-12-31 23:45:00",
    ]
    assert evaluate_formatted(floor_timestamp(x, 7 * 86_400)) == [
        "2024-03-04 00:00:00",
        "1969-12-29 00:00:00",
    ]
    assert evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        elapsed_time(add_seconds(x, 30_030), x, "minute"),
    ) == [-500.5, -500.5]


def test_format_number_uses_shortest_representation(spark):
    rng = random.Random(0)
    numbers = [
        round(10 ** rng.uniform(-3, 7), rng.randint(3, 18)) for _ in range(50_000)
    ]
    numbers += [-(2.0**power) for power in range(-9, 23)]
    formatted_col = format_number(col("x"))
    assert evaluate(spark, "double", numbers, formatted_col) == [
        repr(number).removesuffix(".0") for number in numbers
    ]
    special_values = [-0.0, float("nan"), float("-inf"), 1e300, None]
    assert evaluate(spark, "double", special_values, formatted_col) == [
        "0",
        "NaN",
        "-Infinity",
        "1.0E300",
        None,
    ]


def test_rounded_mean_rounds_half_up(spark):
    assert evaluate(
        spark, "long", [2] + [1] * 199 + [None], rounded_mean(col("x"))
    ) == [1.01]


def test_classify_zone(spark):
    stays = [(1, 500.0), (3, -5.0), (5, 500.01), (2, None), (None, 1.0)]
    zone_col = classify_zone(
        classify_acuity(col("x.acuity")), classify_length_of_stay(col("x.minutes"))
    )
    assert evaluate(spark, "struct<acuity:int,minutes:double>", stays, zone_col) == [
        "Q1",
        "Q2",
        "Q3",
        "Q4",
        "Q2",
    ]
    assert evaluate(
        spark, "string", ["Medium"], classify_zone(col("x"), lit("Normal"))
    ) == [None]
