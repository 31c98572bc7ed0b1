"""Emergency department operators, where each case is a stay described by acuity, length of stay and crowding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from caseweave.activities import DISCHARGE, ENTER, MILESTONES, TRIAGE
from caseweave.functions.cohorts import (
    ACUITY_LEVELS,
    classify_acuity,
    classify_length_of_stay,
    classify_zone,
)
from caseweave.operators import sampling
from caseweave.operators.cases import (
    activity_case_attribute,
    aggregate_cases,
    earliest_activity_time,
    filter_cohort,
    latest_activity_time,
    add_length_of_stay,
    value_at_first_event,
    select_cases,
)
from caseweave.operators.event_log import EventLog, as_event_log, filter_activities
from caseweave.operators.occupancy import peak_concurrency
from caseweave.sources.storage import materialize

ZONE_COLUMNS = (
    "acuity_case",
    "acuity_group",
    "disposition_case",
    "los_min",
    "los_group",
    "zone",
)


def as_stay_log(df: DataFrame) -> EventLog:
    """Wrap an exported log as an `EventLog`. `event_id` is the position in the export and breaks timestamp ties."""
    return as_event_log(
        df, case="stay_id", activity="activity", ts="timestamps", order_by="event_id"
    )


def as_pathway_log(steps: DataFrame) -> EventLog:
    """Wrap ancillary workflow steps as an `EventLog`. Case ids are unique only within their `pathway`."""
    return as_event_log(
        steps,
        case=["pathway", "case_id"],
        activity="activity",
        ts="ts",
        order_by="step_id",
    )


def stay_attributes(log: EventLog) -> dict[str, Column]:
    """Return per-stay aggregates: acuity at first triage, disposition at first discharge, arrival and departure."""
    return {
        "acuity_case": value_at_first_event(log, TRIAGE, "acuity"),
        "disposition_case": value_at_first_event(log, DISCHARGE, "disposition"),
        "arrival": earliest_activity_time(ENTER),
        "departure": latest_activity_time(DISCHARGE),
    }


def is_triaged() -> Column:
    """Return whether a stay's `acuity_case` is a valid triage level. Cohort analyses include only these stays."""
    return col("acuity_case").isin(*ACUITY_LEVELS)


def filter_triaged(log: EventLog, reused: bool = False) -> EventLog:
    """Filter the log to stays with a valid triage level and add `acuity_case` to each event.

    Set `reused` if several queries read the result, so that the acuities are materialized instead of recomputed.
    """
    acuities = activity_case_attribute(log, TRIAGE, "acuity")
    return filter_cohort(
        log, materialize(acuities) if reused else acuities, "acuity_case", ACUITY_LEVELS
    )


def stay_sizes(log: EventLog) -> DataFrame:
    """Return each stay's `acuity_case` and `n_events`."""
    return aggregate_cases(
        log,
        acuity_case=value_at_first_event(log, TRIAGE, "acuity"),
        n_events=count("*"),
    )


def sample_to_budget(
    log: EventLog, event_budget: int | None, seed: int = sampling.DEFAULT_SEED
) -> EventLog:
    """Sample whole triaged stays, stratified by acuity, to about `event_budget` events. If None, return the full log."""
    if event_budget is None:
        return log
    stays = materialize(stay_sizes(log).where(is_triaged()))
    fraction = sampling.sampling_fraction(stays, event_budget)
    sample = sampling.stratified_case_sample(
        stays, log.case, "acuity_case", fraction, seed
    )
    return select_cases(log, sample.where("sampled"))


def with_zones(stays: DataFrame) -> DataFrame:
    """Add length of stay, `acuity_group`, `los_group` and `zone`. Requires `acuity_case`, `arrival` and `departure`."""
    groups = {
        "acuity_group": classify_acuity(col("acuity_case")),
        "los_group": classify_length_of_stay(col("los_min")),
    }
    return (
        add_length_of_stay(stays)
        .withColumns(groups)
        .withColumn("zone", classify_zone(col("acuity_group"), col("los_group")))
    )


def zoned_stays(log: EventLog) -> DataFrame:
    """Return one row per triaged stay with its arrival, departure and the `ZONE_COLUMNS`."""
    return with_zones(
        aggregate_cases(
            filter_activities(log, MILESTONES), **stay_attributes(log)
        ).where(is_triaged())
    )


def with_concurrency(stays: DataFrame) -> DataFrame:
    """Add each stay's peak `concurrency` among `stays` and materialize. Null for open stays and reversed intervals."""
    stays = materialize(stays)
    return materialize(
        stays.join(
            peak_concurrency(stays, ["stay_id"]).hint("merge"), "stay_id", "left"
        )
    )


def stays_with_concurrency(log: EventLog, *attributes: str) -> DataFrame:
    """Materialize the triaged stays that have a peak `concurrency`, with their timestamps and the given `ZONE_COLUMNS`."""
    stays = zoned_stays(log).select("stay_id", "arrival", "departure", *attributes)
    return with_concurrency(stays.where("arrival <= departure"))
