"""Data quality checks for source rows that the log build would drop, duplicate or misplace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from caseweave.functions.numbers import total
from caseweave.operators.event_log import parse_time_column
from caseweave.operators.log_build import (
    STAY_KEY,
    Tables,
    find_skewed_stays,
    stay_bounds,
)
from caseweave.operators.reports import union_all
from caseweave.operators.skew import salted_join
from caseweave.sources.tables import create_small_df

AUDIT_METRICS = (
    "n_rows",
    "n_repeats",
    "n_no_stay",
    "n_orphans",
    "n_wrong_subject",
    "n_untimed",
    "n_early",
    "n_late",
)


def _deduplicate_with_counts(table_name: str, table: DataFrame) -> DataFrame:
    """Deduplicate rows, count their occurrences as `copies` and select only the columns the checks need."""
    distinct_rows = table.groupBy(*table.columns).agg(count("*").alias("copies"))
    check_cols = []
    if table_name == "edstays":
        arrival = parse_time_column(table, "intime")
        departure = parse_time_column(table, "outtime")
        check_cols = [
            (arrival.isNull() | departure.isNull()).alias("untimed"),
            (arrival >= departure).alias("reversed"),
        ]
    elif "charttime" in table.columns:
        chart_time = parse_time_column(table, "charttime")
        check_cols = [
            chart_time.isNull().alias("untimed"),
            chart_time.alias("charted_at"),
        ]
    return distinct_rows.select(
        lit(table_name).alias("table_name"),
        "stay_id",
        "subject_id",
        "copies",
        *check_cols
    )


def audit_sources(tables: Tables) -> DataFrame:
    """Return the `AUDIT_METRICS` for each source table. Counts include duplicate rows and may overlap."""
    stays = tables["edstays"]
    rows = union_all(
        _deduplicate_with_counts(name, table) for name, table in tables.items()
    )
    known_stays = stay_bounds(stays).select(
        "stay_id", "arrival", "end", lit(True).alias("known_stay")
    )
    joined = salted_join(
        rows,
        known_stays,
        STAY_KEY,
        "left",
        find_skewed_stays(tables),
        ["subject_id", "charted_at"],
    )
    by_patient = joined.groupBy(
        "table_name", "stay_id", "subject_id", "known_stay"
    ).agg(
        expr("sum(copies) AS n_rows"),
        expr("sum(copies - 1) AS n_repeats"),
        expr("sum(copies) FILTER (WHERE untimed) AS n_untimed"),
        expr("sum(copies) FILTER (WHERE charted_at < arrival) AS n_early"),
        expr("sum(copies) FILTER (WHERE reversed OR charted_at >= `end`) AS n_late"),
    )
    known_patients = (
        stays.select("stay_id", "subject_id")
        .distinct()
        .withColumn("known_patient", lit(True))
    )
    metrics = by_patient.join(
        known_patients, ["stay_id", "subject_id"], "left"
    ).selectExpr(
        "*",
        "IF(stay_id IS NULL, n_rows, 0) AS n_no_stay",
        "IF(stay_id IS NOT NULL AND known_stay IS NULL, n_rows, 0) AS n_orphans",
        "IF(known_stay AND subject_id IS NOT NULL AND known_patient IS NULL, n_rows, 0) AS n_wrong_subject",
    )
    table_names = create_small_df(
        stays.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return (
        union_all([metrics, table_names])
        .groupBy("table_name")
        .agg(*[total(name).alias(name) for name in AUDIT_METRICS])
    )
