"""Jobs that profile, sample and export cohorts of stays by acuity, length of stay and crowding."""

import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide

from caseweave.concurrency import run_concurrently
from caseweave.functions.cohorts import NORMAL_STAY_MINUTES
from caseweave.functions.numbers import share_of_total
from caseweave.functions.times import elapsed_time, format_timestamp
from caseweave.operators import cases, sampling
from caseweave.operators.event_log import EventLog, preview
from caseweave.operators.occupancy import flag_crowded
from caseweave.operators.percentiles import (
    histogram,
    non_null_count,
    non_null_mean,
    summarize_histogram,
    weighted_count_if,
)
from caseweave.operators.statistics import attribute_distribution
from caseweave.operators.stays import (
    ZONE_COLUMNS,
    is_triaged,
    stay_attributes,
    as_stay_log,
    stay_sizes,
    with_concurrency,
    sample_to_budget,
    zoned_stays,
)
from caseweave.plans.inputs import resolve_log_path, read_stay_log
from caseweave.sources.csv import export_csv, read_exported_log
from caseweave.sources.schemas import require_columns
from caseweave.sources.staged_run import StagedRun
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.sources.tables import write_stage

STUDY_COLUMNS = ("stay_id", "activity", "timestamps", "acuity", "disposition")

# The acuity level exported as a separate cohort: the middle of the scale, and the largest group.
EXPORTED_ACUITY = 3
CROWDING_COLUMNS = ("concurrency", "crowded_flag")


def case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log to one row per stay with patient attributes, acuity, disposition, times and event count."""
    log = read_stay_log(spark, data_dir)
    attribute_aggs = {
        **{
            name: cases.first_non_null(log, name)
            for name in ("subject_id", "hadm_id", "gender", "arrival_transport")
        },
        "first_acuity": cases.first_non_null(log, "acuity"),
        **stay_attributes(log),
    }
    stays = cases.aggregate_cases(
        log,
        **attribute_aggs,
        duration_s=elapsed_time(F.min("ts"), F.max("ts")).cast("long"),
        n_events=count("*"),
    )
    return cases.add_length_of_stay(stays).select(
        "stay_id", *attribute_aggs, "los_min", "duration_s", "n_events"
    )


def acuity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stay-weighted and event-weighted distributions of triage acuity."""
    return attribute_distribution(
        stay_sizes(read_stay_log(spark, data_dir)), "acuity_case", events="n_events"
    )


def los_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay per acuity and for 'all' triaged stays, with exact percentiles."""
    stays = zoned_stays(read_stay_log(spark, data_dir))
    los_histogram = histogram(
        stays.withColumn("cohort", expr("explode(array(string(acuity_case), 'all'))")),
        "los_min",
        ["cohort"],
    )
    percentiles = {f"p{percent}_min": percent / 100 for percent in (25, 50, 75, 95)}
    return summarize_histogram(
        los_histogram,
        ["cohort"],
        percentiles,
        F.sum("weight").alias("n_cases"),
        non_null_count().alias("n_known"),
        non_null_mean().alias("mean_min"),
        try_divide(
            weighted_count_if(col("value") <= NORMAL_STAY_MINUTES), non_null_count()
        ).alias("share_within_500"),
    ).select(
        "cohort", "n_cases", "n_known", "mean_min", *percentiles, "share_within_500"
    )


def _sampling_frame(log: EventLog) -> DataFrame:
    return materialize(stay_sizes(log).where(is_triaged()))


def _sample_and_write(
    log: EventLog, stays: DataFrame, fraction: float, seed: int, output_dir: str
) -> DataFrame:
    flagged_stays = materialize(
        sampling.stratified_case_sample(stays, log.case, "acuity_case", fraction, seed)
    )
    sampled_events = _join_stay_attributes(
        log, flagged_stays.where("sampled").select("stay_id", "acuity_case")
    )
    write_stage(sampled_events.drop("ts"), output_dir, "sampled_log")
    return flagged_stays


def stratified_case_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.25,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Take an exact, reproducible sample of stays stratified by acuity and write their events to `sampled_log`.

    Returns every triaged stay with a `sampled` flag.
    """
    log = read_stay_log(spark, data_dir)
    return _sample_and_write(
        log,
        _sampling_frame(log),
        fraction,
        seed,
        resolve_output_dir(spark, output_dir, "case-sample"),
    )


def sample_log_to_event_budget(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    event_budget: int = sampling.DEFAULT_EVENT_BUDGET,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Sample whole stays, stratified by acuity, and write about `event_budget` events to `sampled_log`.

    Returns the sample size per acuity.
    """
    log = read_stay_log(spark, data_dir)
    stays = _sampling_frame(log)
    fraction = sampling.sampling_fraction(stays, event_budget)
    flagged_stays = _sample_and_write(
        log,
        stays,
        fraction,
        seed,
        resolve_output_dir(spark, output_dir, "budget-sample"),
    )
    strata = flagged_stays.groupBy("acuity_case").agg(
        count("*").alias("n_cases"),
        F.sum("n_events").alias("n_events"),
        lit(fraction).alias("fraction"),
        count_if("sampled").alias("sampled_cases"),
        expr("sum(IF(sampled, n_events, 0)) AS sampled_events"),
    )
    return strata.select(
        *strata.columns[:-1],
        share_of_total("sampled_cases").alias("sampled_share"),
        "sampled_events",
    )


def _join_stay_attributes(log: EventLog, stays: DataFrame) -> DataFrame:
    """Join events to stored or materialized `stays`. Log columns keep their order, followed by the stay attributes."""
    return log.look_up_cases(stays).events.select(
        *dict.fromkeys([*log.events.columns, *stays.columns])
    )


def _format_for_export(events: DataFrame) -> DataFrame:
    return events.withColumn("timestamps", format_timestamp(col("ts"))).drop("ts")


def _export_cohort(
    log: EventLog,
    events: DataFrame,
    attributes: Sequence[str],
    output_dir: str,
    name: str,
) -> None:
    export_df = _format_for_export(
        events.select(*dict.fromkeys([*log.events.columns, *attributes]))
    )
    export_csv(export_df, output_dir, name, log.ordering.heavy.n_rows)


def _export_crowding(log: EventLog, events: DataFrame, output_dir: str) -> None:
    _export_cohort(
        log, events, [*ZONE_COLUMNS, *CROWDING_COLUMNS], output_dir, "crowding_csv"
    )
    first_rows = preview(
        log.with_events(events), ["event_id", "stay_id", *CROWDING_COLUMNS, "threshold"]
    ).collect()
    threshold = first_rows[0].threshold if first_rows else None
    print(
        f"A stay is crowded from {threshold} patients. First rows:",
        *first_rows,
        sep="\n",
        file=sys.stderr,
    )


def _cases_with_acuity(log: EventLog, acuity: int) -> DataFrame:
    return cases.first_case_attribute(log, "acuity").where(col("acuity_case") == acuity)


def _with_crowding(zoned: DataFrame) -> DataFrame:
    flagged_stays, _ = flag_crowded(with_concurrency(zoned))
    return flagged_stays.select(
        "stay_id", *ZONE_COLUMNS, *CROWDING_COLUMNS, "threshold"
    )


def export_acuity_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    acuity: int = EXPORTED_ACUITY,
) -> DataFrame:
    """Export and return all events of the stays whose first recorded acuity is `acuity`, with normalized timestamps."""
    log = read_stay_log(spark, data_dir)
    events = _format_for_export(
        _join_stay_attributes(log, materialize(_cases_with_acuity(log, acuity)))
    )
    output_dir = resolve_output_dir(spark, output_dir, "acuity-cohort")
    export_csv(events, output_dir, f"acuity_{acuity}_csv", log.ordering.heavy.n_rows)
    return events


def export_los_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the triaged stays' events with length of stay, disposition and zone. Returns these columns per event."""
    log = read_stay_log(spark, data_dir)
    events = log.join_cases(
        materialize(zoned_stays(log).select("stay_id", *ZONE_COLUMNS))
    ).events
    _export_cohort(
        log,
        events,
        ZONE_COLUMNS,
        resolve_output_dir(spark, output_dir, "los-zones"),
        "los_zones_csv",
    )
    return events.select(
        "event_id", "stay_id", col("ts").alias("timestamps"), "activity", *ZONE_COLUMNS
    )


def export_crowding_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the triaged stays' events with their zone, peak concurrency and crowded flag.

    Returns the crowding columns for each event. Prints the threshold and the first five rows to stderr.
    """
    log = read_stay_log(spark, data_dir)
    events = log.join_cases(_with_crowding(zoned_stays(log))).events
    _export_crowding(log, events, resolve_output_dir(spark, output_dir, "crowding"))
    return events.select(
        "event_id", "stay_id", "concurrency", "threshold", "crowded_flag"
    )


def _cohort_events(run: StagedRun, log: EventLog, zoned: DataFrame) -> list[DataFrame]:
    """Return the events for the acuity, zone and crowding exports, shuffling the log only once."""
    acuity_stays = _cases_with_acuity(log, EXPORTED_ACUITY)
    flagged_stays = run.table("crowded_stays", partial(_with_crowding, zoned))
    stays = flagged_stays.join(
        acuity_stays.withColumnRenamed("acuity_case", "_first_acuity"),
        "stay_id",
        "full",
    )
    events = run.table("studied_events", lambda: log.join_cases(stays).events)
    acuity_events = events.withColumn("acuity_case", col("_first_acuity"))
    return [df.where(is_triaged()) for df in (acuity_events, events, events)]


def run_cohort_study(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    log_path: str | None = None,
    log_format: str = "parquet",
    event_budget: int | None = None,
    seed: int = sampling.DEFAULT_SEED,
    log_table: str | None = None,
) -> DataFrame:
    """Write the acuity, zone and crowding exports of one log, and report its case mix.

    The log is the `eventlog` table of `data_dir`, or the 'parquet' or 'csv' log at `log_path`. With an
    `event_budget`, zones and crowding are computed on a sample. An interrupted run redoes only incomplete exports.
    `log_table` names a catalog table over the log's files; if it is bucketed by stay, the log isn't shuffled.
    """
    output_dir = resolve_output_dir(spark, output_dir, "cohort-study")
    log_path = resolve_log_path(spark, data_dir, log_path)
    events = (
        spark.table(log_table)
        if log_table
        else read_exported_log(spark, log_path, log_format)
    )
    require_columns(events, STUDY_COLUMNS, "The log of a cohort study")
    with StagedRun(
        spark, output_dir, [log_path], event_budget=event_budget, seed=seed
    ) as run:
        # Every export reads the log, so parse a CSV log once into a staging table.
        log = as_stay_log(
            run.table("parsed_log", lambda: events) if log_format == "csv" else events
        )
        stays = run.table(
            "stays", lambda: zoned_stays(sample_to_budget(log, event_budget, seed))
        )
        acuity_events, zone_events, crowding_events = _cohort_events(run, log, stays)
        cohort_name = f"acuity_{EXPORTED_ACUITY}_csv"
        exports = {
            "acuity_export": lambda: _export_cohort(
                log, acuity_events, ["acuity_case"], output_dir, cohort_name
            ),
            "zone_export": lambda: _export_cohort(
                log, zone_events, ZONE_COLUMNS, output_dir, "los_zones_csv"
            ),
            "crowding_export": lambda: _export_crowding(
                log, crowding_events, output_dir
            ),
        }
        run_concurrently(
            {name: partial(run.stage, name, export) for name, export in exports.items()}
        )
    attribute_values = stays.unpivot(
        [], ["los_group", "zone", "disposition_case"], "attribute", "value"
    )
    return attribute_distribution(
        attribute_values, "value", ["attribute"]
    ).withColumnRenamed("case_share", "share")
