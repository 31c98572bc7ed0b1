"""Ingestion of delivered CSV records into the six source tables.

Spark's CSV reader repairs malformed quoting and reads a quoted empty field as null. This loader must reject malformed
quoting and preserve empty strings, so it validates and splits records with regular expressions based on RFC 4180.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from caseweave.concurrency import run_concurrently
from caseweave.operators.reports import union_all
from caseweave.operators.skew import repartition_small_scan
from caseweave.sources.schemas import LOG_ATTRIBUTES, SOURCE_COLUMNS, build_schema
from caseweave.sources.storage import materialize
from caseweave.sources.tables import append_stage, read_stage
from caseweave.sources.versions import get_current_version

QUARANTINE = "quarantine"
RECORD_SCHEMA = build_schema(
    [
        "subject_id",
        "hadm_id",
        "stay_id",
        "intime",
        "outtime",
        "charttime",
        *LOG_ATTRIBUTES,
    ]
)

# Possessive quantifiers prevent backtracking, so matching takes linear time and long fields can't overflow the stack.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
DECIMAL_PATTERN = r"\A(-?[0-9]++(?:\.[0-9]++)?)\z"
INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0++)?\z"


def _value_by_table_sql(values: list[int]) -> str:
    """Build SQL that indexes `values` (one per source table) by `table_index`, yielding null for an unknown table."""
    return f"get(array({', '.join(map(str, values))}), table_index)"


def _field_text_sql(name: str) -> str:
    positions = [
        columns.index(name) if name in columns else -1
        for columns in SOURCE_COLUMNS.values()
    ]
    return f"get(fields, {_value_by_table_sql(positions)})"


def _cast_field_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return _field_text_sql(field.name)
    pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
    )
    number_sql = f"regexp_extract({_field_text_sql(field.name)}, r'{pattern}', 1)"
    return f"try_cast({number_sql} AS {field.dataType.simpleString()})"


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse non-header lines, adding a `status` and, when the status is 'loaded', a typed `record`.

    The other statuses are 'unknown_table', 'bad_shape' (malformed quoting or wrong field count) and
    'bad_number'.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), "line"), lit(f",({FIELD_PATTERN})")
    )
    tokenized = lines.where(col("line_no") != 1).select(
        "*",
        (array_position(lit(list(SOURCE_COLUMNS)), col("table_name")) - 1)
        .cast("int")
        .alias("table_index"),
        when(col("line").rlike(RECORD_PATTERN), transform(raw_fields, _unquote)).alias(
            "fields"
        ),
    )
    record_sql = ", ".join(
        f"{_cast_field_sql(field)} AS {field.name}" for field in RECORD_SCHEMA
    )
    numeric_cols = [
        field.name for field in RECORD_SCHEMA if isinstance(field.dataType, NumericType)
    ]
    bad_number_sql = " OR ".join(
        f"({_field_text_sql(name)} IS NOT NULL AND record.{name} IS NULL)"
        for name in numeric_cols
    )
    expected_field_count = expr(
        _value_by_table_sql([len(columns) for columns in SOURCE_COLUMNS.values()])
    )
    status = (
        when(expected_field_count.isNull(), "unknown_table")
        .when(~array_size("fields").eqNullSafe(expected_field_count), "bad_shape")
        .when(expr(bad_number_sql), "bad_number")
        .otherwise("loaded")
    )
    return (
        tokenized.withColumn("record", expr(f"struct({record_sql})"))
        .withColumn("status", status)
        .withColumn("record", when(col("status") == "loaded", col("record")))
        .drop("table_index", "fields")
    )


def _append_new_lines(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    spark = rows.sparkSession
    if get_current_version(spark, f"{output_dir}/{name}"):
        rows = rows.join(
            read_stage(spark, output_dir, name, "line_id long"), "line_id", "left_anti"
        )
    return append_stage(rows.hint("rebalance"), output_dir, name)


def load_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid records to the six source tables, quarantine the rest, and return all stored lines.

    The load is idempotent: each target skips the `line_id`s it already contains, so reruns and restarts are safe.
    """
    parsed = materialize(parse_deliveries(repartition_small_scan(lines)))
    is_valid = col("status") == "loaded"
    rows_by_target = {
        table: parsed.where(is_valid & (col("table_name") == table)).select(
            "line_id", *[f"record.{name}" for name in columns]
        )
        for table, columns in SOURCE_COLUMNS.items()
    }
    rows_by_target[QUARANTINE] = parsed.where(~is_valid).select(
        "line_id",
        "table_name",
        "file_name",
        "line_no",
        "line",
        col("status").alias("reason"),
    )
    stored_tables = run_concurrently(
        {
            name: partial(_append_new_lines, rows, output_dir, name)
            for name, rows in rows_by_target.items()
        }
    )

    result_dfs = [stored_tables[QUARANTINE].withColumnRenamed("reason", "status")]
    result_dfs += [
        stored_tables[table].selectExpr(
            "*", f"'{table}' AS table_name", "'loaded' AS status"
        )
        for table in SOURCE_COLUMNS
    ]
    return union_all(result_dfs).select(
        "line_id", "table_name", "status", *RECORD_SCHEMA.names
    )
