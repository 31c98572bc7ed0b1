"""Build one event log from the six source tables.

The tables have no primary keys: a stay may be registered twice, in which case each registration produces its own
events. The join key is always `stay_id`, and the potentially skewed table is the salted side. Pass the result
of `find_skewed_stays` as `heavy`, so that a full build samples its inputs only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from caseweave.activities import (
    ACTIVITIES,
    CHART_ACTIVITIES,
    DISCHARGE,
    DISPENSATION,
    ENTER,
    RECONCILIATION,
    TRIAGE,
    VITAL_SIGN_CHECK,
)
from caseweave.functions.times import add_seconds
from caseweave.operators.event_log import parse_time_column
from caseweave.operators.reports import union_all
from caseweave.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    lookup_join,
    required_partition_count,
    salted_join,
)
from caseweave.sources.schemas import LOG_ATTRIBUTES, LOG_SCHEMA
from caseweave.sources.storage import materialize

STAY_KEY = ["stay_id"]
ID_COLUMNS = ("stay_id", "subject_id", "hadm_id")

# Triage rows have no timestamp, so they are placed this many seconds after arrival.
TRIAGE_OFFSET_S = 1

# Selects the diagnoses attached to a discharge: those ranked first or unranked.
IS_PRIMARY = "seq_num = 1 OR seq_num IS NULL"
DIAGNOSIS_ATTRIBUTES = ("seq_num", "icd_code", "icd_version", "icd_title")

Tables = dict[str, DataFrame]


def find_skewed_stays(tables: Tables) -> SkewedKeys:
    """Find the stay ids, including null, that have too many rows across the tables for a single task."""
    return find_skewed_keys(
        union_all(table.select(*STAY_KEY) for table in tables.values()), STAY_KEY
    )


def _attribute_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in LOG_ATTRIBUTES]


def case_ids(stays: DataFrame) -> DataFrame:
    """Return the distinct combinations of patient, hospital admission and stay ids."""
    return stays.select("subject_id", "hadm_id", "stay_id").distinct()


def filter_valid_stays(stays: DataFrame) -> DataFrame:
    """Keep the registrations where both timestamps are present and `intime` is before `outtime`."""
    return stays.where(
        parse_time_column(stays, "intime") < parse_time_column(stays, "outtime")
    )


def stay_bounds(stays: DataFrame) -> DataFrame:
    """Return one row per stay with its earliest `arrival`, earliest `end`, latest `departure` and `is_valid` flag."""
    stay_times = stays.select(
        "stay_id",
        *[parse_time_column(stays, name).alias(name) for name in ("intime", "outtime")],
    )
    return stay_times.groupBy("stay_id").agg(
        F.min("intime").alias("arrival"),
        F.min("outtime").alias("end"),
        F.max("outtime").alias("departure"),
        bool_or(col("intime") < col("outtime")).alias("is_valid"),
    )


def _stay_events(
    stays: DataFrame, activity: str, time_column: str, attributes: list[str]
) -> DataFrame:
    return stays.select(
        *ID_COLUMNS,
        parse_time_column(stays, time_column).alias("timestamps"),
        lit(activity).alias("activity"),
        *attributes,
    )


def enter_events(stays: DataFrame) -> DataFrame:
    """Build one arrival event per registration, with the patient's demographics."""
    return _stay_events(stays, ENTER, "intime", ["gender", "race", "arrival_transport"])


def discharge_events(stays: DataFrame) -> DataFrame:
    """Build one discharge event per registration, with its disposition."""
    return _stay_events(stays, DISCHARGE, "outtime", ["disposition"])


def diagnosed_stays(diagnosis: DataFrame) -> DataFrame:
    """Return one row per stay that has any diagnosis, with a `has_primary` flag."""
    return diagnosis.groupBy("stay_id").agg(
        bool_or(expr(IS_PRIMARY)).alias("has_primary")
    )


def attach_primary_diagnosis(
    discharges: DataFrame,
    diagnosis: DataFrame,
    keep_unmatched: bool = False,
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Join discharges to their primary diagnoses, producing one row per match.

    A stay without any diagnosis keeps its discharge, with null diagnosis columns. The discharge of a stay with only
    secondary diagnoses is dropped, unless `keep_unmatched` is set, which keeps it and flags it in a `rescued` column.
    """
    primary_diagnoses = diagnosis.where(IS_PRIMARY).select(
        "stay_id", *DIAGNOSIS_ATTRIBUTES
    )
    matched = salted_join(
        primary_diagnoses, discharges, STAY_KEY, heavy=heavy, spread_by=["icd_code"]
    )
    matched = matched.select(*discharges.columns, *DIAGNOSIS_ATTRIBUTES)
    flagged = salted_join(
        discharges, diagnosed_stays(diagnosis), STAY_KEY, "left", heavy, ["timestamps"]
    )
    if not keep_unmatched:
        return union_all(
            [matched, flagged.where("has_primary IS NULL").drop("has_primary")]
        )
    unmatched = flagged.where("has_primary IS NOT TRUE").withColumn(
        "rescued", col("has_primary").isNotNull()
    )
    return union_all(
        [matched.withColumn("rescued", lit(False)), unmatched.drop("has_primary")]
    )


def triage_events(
    triage: DataFrame,
    stays: DataFrame,
    offset_s: int = TRIAGE_OFFSET_S,
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Build one event per triage row and matching registration, timestamped `offset_s` seconds after arrival."""
    triaged_at = add_seconds(parse_time_column(stays, "intime"), offset_s).alias(
        "timestamps"
    )
    events = triage.select(
        "stay_id", lit(TRIAGE).alias("activity"), *_attribute_columns(triage)
    )
    return salted_join(
        events,
        stays.select(*ID_COLUMNS, triaged_at),
        STAY_KEY,
        "inner",
        heavy,
        _attribute_columns(triage),
    )


def filter_timed_chart_rows(chart: DataFrame) -> DataFrame:
    """Keep the chart rows that have a stay id and a parseable `charttime`, which is added as `ts`."""
    return chart.withColumn("ts", parse_time_column(chart, "charttime")).where(
        "stay_id IS NOT NULL AND ts IS NOT NULL"
    )


def label_chart_rows(chart: DataFrame, activity: str) -> DataFrame:
    """Convert chart rows to events of the given activity, without joining them to their stay."""
    timestamp = parse_time_column(chart, "charttime").alias("timestamps")
    return chart.select(
        "stay_id",
        timestamp,
        lit(activity).alias("activity"),
        *_attribute_columns(chart),
    )


def build_registration_lookup(stays: DataFrame) -> DataFrame:
    """Build the lookup table for chart rows: each registration's ids with its stay's `end` and `is_valid`.

    The result can be passed in place of `stays`, so that the three chart tables can share it.
    """
    if {"end", "is_valid"} <= set(stays.columns):
        return stays
    bounds = stay_bounds(stays).select("stay_id", "end", "is_valid")
    return stays.select(*ID_COLUMNS).join(bounds.hint("merge"), "stay_id")


def is_late() -> Column:
    """Return a predicate for events at or after their stay's `end`. It is false if either timestamp is null."""
    return coalesce(col("timestamps") >= col("end"), lit(False))


def join_chart_to_registrations(
    chart_rows: DataFrame, registrations: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Join labelled chart rows to the output of `build_registration_lookup`, dropping orphan rows.

    The patient id is taken from the registration.
    """
    return salted_join(
        chart_rows,
        registrations.select(*ID_COLUMNS, "end"),
        STAY_KEY,
        "inner",
        heavy,
        ["timestamps"],
    )


def chart_events(
    chart_rows: DataFrame, registrations: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Match labelled chart rows to registrations and drop those at or after discharge, using a single join."""
    return (
        join_chart_to_registrations(chart_rows, registrations, heavy)
        .where(~is_late())
        .drop("end")
    )


def vitalsign_events(
    vitalsign: DataFrame, stays: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Build one event per vital-sign check before discharge."""
    return chart_events(
        label_chart_rows(vitalsign, VITAL_SIGN_CHECK),
        build_registration_lookup(stays),
        heavy,
    )


def medrecon_events(
    medrecon: DataFrame, stays: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Build one event per home medication recorded before discharge."""
    return chart_events(
        label_chart_rows(medrecon, RECONCILIATION),
        build_registration_lookup(stays),
        heavy,
    )


def pyxis_events(
    pyxis: DataFrame, stays: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Build one event per medication dispensed before discharge."""
    return chart_events(
        label_chart_rows(pyxis, DISPENSATION), build_registration_lookup(stays), heavy
    )


def drop_after_end(
    events: DataFrame, end_events: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Drop events at or after the earliest of their stay's `end_events`, such as its discharge events."""
    earliest_ends = end_events.groupBy("stay_id").agg(F.min("timestamps").alias("end"))
    return (
        salted_join(events, earliest_ends, STAY_KEY, "left", heavy, ["timestamps"])
        .where(~is_late())
        .drop("end")
    )


def milestone_events(tables: Tables, heavy: SkewedKeys | None = None) -> Tables:
    """Build the arrival, triage and discharge events, keyed by activity label."""
    stays = tables["edstays"]
    return {
        ENTER: enter_events(stays),
        TRIAGE: triage_events(tables["triage"], stays, heavy=heavy),
        DISCHARGE: attach_primary_diagnosis(
            discharge_events(stays), tables["diagnosis"], heavy=heavy
        ),
    }


def union_labelled_charts(tables: Tables) -> DataFrame:
    """Union the three chart tables, labelling each row with its activity."""
    return union_all(
        label_chart_rows(tables[name], activity)
        for name, activity in CHART_ACTIVITIES.items()
    )


def activity_tables(tables: Tables, heavy: SkewedKeys | None = None) -> Tables:
    """Build one event table per activity label, each with its own attributes."""
    registrations = materialize(build_registration_lookup(tables["edstays"]))
    return {
        **milestone_events(tables, heavy),
        VITAL_SIGN_CHECK: vitalsign_events(tables["vitalsign"], registrations, heavy),
        RECONCILIATION: medrecon_events(tables["medrecon"], registrations, heavy),
        DISPENSATION: pyxis_events(tables["pyxis"], registrations, heavy),
    }


def align_to_log_schema(
    events: DataFrame, schema: StructType = LOG_SCHEMA
) -> DataFrame:
    """Select the columns in log schema order, filling missing attributes with typed nulls."""
    existing_columns = set(events.columns)
    return events.selectExpr(
        *[
            (
                field.name
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in schema
        ]
    )


def attach_case_ids(
    events: DataFrame, ids: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Join events to their stay's `case_ids` rows, producing one row per match with that row's `hadm_id`."""
    return lookup_join(
        events.drop("hadm_id"),
        ids.select("stay_id", "hadm_id"),
        STAY_KEY,
        "inner",
        heavy,
    )


def build_event_log(
    tables: Tables, clean: bool = False, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Build the 31-column log of all six activities. `clean` excludes stays that have no valid registration.

    The result is equivalent to applying `attach_case_ids` to the `activity_tables`. The id join and validity filter
    are applied to the registrations instead of the events, so each chart row is shuffled only once.
    """
    heavy = find_skewed_stays(tables) if heavy is None else heavy
    stays = tables["edstays"]
    ids = case_ids(stays).drop("subject_id")
    if clean:
        ids = ids.join(filter_valid_stays(stays).hint("merge"), "stay_id", "left_semi")
    stays = materialize(
        salted_join(stays.drop("hadm_id"), ids, STAY_KEY, "inner", heavy)
    )
    charted_events = chart_events(
        union_labelled_charts(tables), build_registration_lookup(stays), heavy
    )
    return align_to_log_schema(
        union_all(
            [
                *milestone_events({**tables, "edstays": stays}, heavy).values(),
                charted_events,
            ]
        )
    )


def clean_event_log(
    log: DataFrame, stays: DataFrame, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Keep the events of stays that have a valid registration."""
    valid_stay_ids = filter_valid_stays(stays).select("stay_id").distinct()
    return lookup_join(log, valid_stay_ids, STAY_KEY, "left_semi", heavy)


def sort_built_log(log: DataFrame, n_rows: float = 0) -> DataFrame:
    """Sort a built log by stay and timestamp. Ties are deterministic and follow the order of a typical visit.

    Pass an estimated `n_rows` to keep each partition within the per-task row limit. The tie-breaker columns are added
    after the shuffle because they would not compress in it.
    """
    tie_breakers = {
        "_rank": array_position(lit(list(ACTIVITIES)), col("activity")),
        "_content": xxhash64(*log.columns),
    }
    sort_keys = ["stay_id", asc_nulls_last("timestamps")]
    n_partitions = required_partition_count(log.sparkSession, n_rows)
    partitioned = log.repartitionByRange(
        *filter(None, [n_partitions]), *sort_keys, *tie_breakers.values()
    )
    return (
        partitioned.withColumns(tie_breakers)
        .sortWithinPartitions(*sort_keys, *tie_breakers)
        .drop(*tie_breakers)
    )
