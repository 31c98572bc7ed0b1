"""Daily HyperLogLog sketches for estimating distinct cases and patients over any period without rescanning the log."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    xxhash64,
)

from caseweave.functions.numbers import total
from caseweave.operators.event_log import EventLog

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def daily_summaries(log: EventLog, patient_col: str = "subject_id") -> DataFrame:
    """Aggregate timestamped events by `day` into an exact event count and mergeable case and patient sketches."""
    return (
        log.events.groupBy(col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("n_events"),
            hll_sketch_agg(xxhash64(*log.case), HLL_PRECISION_BITS).alias("cases"),
            hll_sketch_agg(patient_col, HLL_PRECISION_BITS).alias("patients"),
        )
        .where("day IS NOT NULL")
    )


def _sketch_estimates() -> list[Column]:
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("cases", "patients")
    ]
    return [total("n_events").alias("n_events"), *estimates]


def estimate_range(
    summaries: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return one row with the event count and estimated distinct cases and patients for an inclusive date range."""
    return summaries.where(col("day").between(start_date, end_date)).agg(
        *_sketch_estimates()
    )


def estimate_periods(summaries: DataFrame) -> DataFrame:
    """Return the event count and estimated distinct cases and patients per `period`: each day, each month and 'all'."""
    day = col("day").cast("string")
    periods = explode(array(day, substring(day, 1, 7), lit("all")))
    return (
        summaries.withColumn("period", periods)
        .groupBy("period")
        .agg(*_sketch_estimates())
    )
