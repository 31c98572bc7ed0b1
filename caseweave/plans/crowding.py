"""Jobs that measure emergency department occupancy and the effect of crowding on care."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor, lit, percentile_approx

from caseweave.activities import DISCHARGE, ENTER, VITAL_SIGN_CHECK
from caseweave.operators import occupancy
from caseweave.operators.cases import case_intervals
from caseweave.operators.percentiles import (
    histogram,
    non_null_count,
    summarize_histogram,
    weighted_count_if,
)
from caseweave.operators.process_map import steps
from caseweave.operators.statistics import cohort_distribution
from caseweave.operators.stays import stays_with_concurrency
from caseweave.plans.inputs import read_stay_log
from caseweave.sources.storage import materialize


def _read_stay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_intervals(read_stay_log(spark, data_dir), ENTER, DISCHARGE)


def occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of patients present after every arrival and departure."""
    return occupancy.occupancy_timeline(
        materialize(_read_stay_intervals(spark, data_dir)), ["stay_id"]
    )


def hourly_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patients present, arrivals, and the mean and peak census for every occupied clock hour."""
    return occupancy.hourly_census(_read_stay_intervals(spark, data_dir))


def crowding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which the census is at or above the 75th percentile of the census at arrival."""
    return occupancy.crowding_episodes(_read_stay_intervals(spark, data_dir))


def stay_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone, peak number of concurrent patients and crowded flag of each completed, triaged stay."""
    stays, _ = occupancy.flag_crowded(
        stays_with_concurrency(read_stay_log(spark, data_dir), "zone")
    )
    return stays


def disposition_by_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of dispositions, such as admissions, between crowded and non-crowded stays."""
    stays, _ = occupancy.flag_crowded(
        stays_with_concurrency(read_stay_log(spark, data_dir), "disposition_case")
    )
    return cohort_distribution(stays, "crowded_flag", "disposition_case")


def vital_gaps_by_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median interval between consecutive vital-sign checks by crowded flag and acuity group.

    Shows whether high-acuity patients are still checked more often during crowding.
    """
    log = read_stay_log(spark, data_dir)
    cohort_columns = ["crowded_flag", "acuity_group"]
    stays, _ = occupancy.flag_crowded(stays_with_concurrency(log, "acuity_group"))
    gaps = steps(
        log.join_cases(stays.select("stay_id", *cohort_columns)), cohort_columns
    ).where(
        (col("src") == VITAL_SIGN_CHECK)
        & (col("dst") == VITAL_SIGN_CHECK)
        & col("gap_s").isNotNull()
    )
    # Add one row with a null gap per stay, so a single histogram counts both stays and gaps.
    gap_histogram = histogram(
        gaps.unionByName(stays.select(*cohort_columns), allowMissingColumns=True),
        "gap_s",
        cohort_columns,
    )
    n_cases = weighted_count_if(col("value").isNull()).alias("n_cases")
    return summarize_histogram(
        gap_histogram,
        cohort_columns,
        {"median_gap_s": 0.5},
        n_cases,
        non_null_count().alias("n_gaps"),
    )


def approx_crowding_threshold(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the crowding threshold with approximate percentiles, and count the stays at or above the estimate."""
    stays = stays_with_concurrency(read_stay_log(spark, data_dir))
    # Interpolate between the values on either side of the target rank, as the exact threshold does.
    n_cases = stays.count()
    rank, weight = divmod(occupancy.CROWDED_QUANTILE * max(n_cases - 1, 0), 1)
    quantiles = [min(1.0, (rank + offset) / max(n_cases, 1)) for offset in (0.5, 1.5)]
    bounds = percentile_approx("concurrency", quantiles, accuracy)
    threshold = stays.select(
        floor(bounds[0] + (bounds[1] - bounds[0]) * weight)
    ).first()[0]
    return stays.agg(
        count("*").alias("n_cases"),
        lit(threshold).cast("long").alias("approx_threshold"),
        count_if(col("concurrency") >= threshold).alias("crowded_cases"),
    )
