"""Declared schemas of the source tables, the feeds and the event log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VITALS = ("temperature", "heartrate", "resprate", "o2sat", "sbp", "dbp")

# Columns of the six source tables, in CSV column order.
SOURCE_COLUMNS = {
    "edstays": (
        "subject_id",
        "hadm_id",
        "stay_id",
        "intime",
        "outtime",
        "gender",
        "race",
        "arrival_transport",
        "disposition",
    ),
    "triage": ("subject_id", "stay_id", *VITALS, "pain", "acuity", "chiefcomplaint"),
    "vitalsign": ("subject_id", "stay_id", "charttime", *VITALS, "rhythm", "pain"),
    "medrecon": (
        "subject_id",
        "stay_id",
        "charttime",
        "name",
        "gsn",
        "ndc",
        "etc_rn",
        "etccode",
        "etcdescription",
    ),
    "pyxis": ("subject_id", "stay_id", "charttime", "med_rn", "name", "gsn_rn", "gsn"),
    "diagnosis": (
        "subject_id",
        "stay_id",
        "seq_num",
        "icd_code",
        "icd_version",
        "icd_title",
    ),
}

# The event log has 31 columns: five common to all events, followed by 26 sparse attributes.
LOG_ATTRIBUTES = (
    "gender",
    "race",
    "arrival_transport",
    "disposition",
    "seq_num",
    "icd_code",
    "icd_version",
    "icd_title",
    *VITALS,
    "pain",
    "acuity",
    "chiefcomplaint",
    "rhythm",
    "name",
    "gsn",
    "ndc",
    "etc_rn",
    "etccode",
    "etcdescription",
    "med_rn",
    "gsn_rn",
)
LOG_COLUMNS = (
    "stay_id",
    "subject_id",
    "hadm_id",
    "timestamps",
    "activity",
    *LOG_ATTRIBUTES,
)

# A column has the same type in every table. Unlisted columns, including raw timestamps, default to string.
_ID_COLUMNS = (
    "subject_id",
    "hadm_id",
    "stay_id",
    "event_id",
    "line_id",
    "revision_id",
    "step_id",
    "case_id",
    "transition_id",
)
_INTEGER_COLUMNS = (
    "seq_num",
    "icd_version",
    "acuity",
    "etc_rn",
    "med_rn",
    "gsn_rn",
    "line_no",
)
COLUMN_TYPES = {
    **dict.fromkeys(_ID_COLUMNS, LongType()),
    **dict.fromkeys(_INTEGER_COLUMNS, IntegerType()),
    **dict.fromkeys(VITALS, DoubleType()),
    **dict.fromkeys(("revised_at", "ts"), TimestampNTZType()),
    **dict.fromkeys(("inputs", "outputs"), ArrayType(StringType())),
    "is_deleted": BooleanType(),
}


def build_schema(columns: Iterable[str], **overrides: DataType) -> StructType:
    """Build a schema for `columns` in the given order, applying any type overrides."""
    types = {**COLUMN_TYPES, **overrides}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


LOG_SCHEMA = build_schema(LOG_COLUMNS, timestamps=TimestampNTZType())

TABLE_SCHEMAS = {
    **{name: build_schema(columns) for name, columns in SOURCE_COLUMNS.items()},
    "source_lines": build_schema(
        ["line_id", "table_name", "file_name", "line_no", "line"]
    ),
    "stay_revisions": build_schema(
        ["revision_id", "revised_at", "is_deleted", *SOURCE_COLUMNS["edstays"]]
    ),
    "eventlog": build_schema(["event_id", *LOG_COLUMNS]),
    "care_steps": build_schema(["step_id", "pathway", "case_id", "activity", "ts"]),
    "care_nets": build_schema(["transition_id", "net", "label", "inputs", "outputs"]),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise `SchemaError` listing any required columns missing from `df`."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{input_name} lacks the columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType, input_name: str) -> None:
    """Raise `SchemaError` unless `df` has every column of `schema` with a matching type. Extra columns are allowed."""
    require_columns(df, schema.names, input_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{input_name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
