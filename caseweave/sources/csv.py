"""CSV I/O in the dialect used by databases and process-map viewers: header row, doubled quotes, no trimming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from caseweave.functions.times import TIMESTAMP_FORMAT
from caseweave.operators.ordering import Ordering, position
from caseweave.sources.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS, build_schema
from caseweave.sources.storage import materialize
from caseweave.sources.versions import SUCCESS_MARKER_OPTIONS, next_version_path

DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Viewers don't distinguish empty strings from nulls, so exports write both as an empty field.
WRITE_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

# Quoted fields may contain line breaks, so files aren't splittable by default. Exports keep files small to compensate.
READ_OPTIONS = {**DIALECT, "multiLine": True, "mode": "FAILFAST"}
ROWS_PER_FILE = 1_000_000
HAS_UNCLOSED_QUOTE = "(length(value) - length(replace(value, '\"'))) % 2 = 1"

# Uncompressed CSV is over ten times a log's stored size. The files aren't split anyway, so gzip costs no parallelism.
PLAIN_ROWS_SETTING = "spark.caseweave.plainExportRows"
DEFAULT_PLAIN_ROWS = ROWS_PER_FILE

# The parser fills unquoted empty fields with this Unicode noncharacter, distinguishing them from quoted empty strings.
NULL_SENTINEL = "\ufdd0"


def export_csv(rows: DataFrame, output_dir: str, name: str, log_size: float = 0) -> str:
    """Write rows to the CSV directory `name` in `output_dir`, replacing any previous export, and return its path.

    Files are written as `.csv.gz` if `log_size`, the row count of the source log, exceeds `PLAIN_ROWS_SETTING`.
    """
    spark = rows.sparkSession
    path = next_version_path(spark, f"{output_dir}/{name}")
    should_compress = log_size > int(
        spark.conf.get(PLAIN_ROWS_SETTING, str(DEFAULT_PLAIN_ROWS))
    )
    writer = rows.write.options(
        **WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, compression="gzip" if should_compress else None)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_sep: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Read CSV fields by position, failing on malformed records. Integers may be written as `3.0000`.

    Empty fields are read as null, except quoted ones in string columns. Line endings are auto-detected unless
    `line_sep` is set. `split_files` lets multiple tasks read each file. This requires one record per line, which is
    validated first.
    """
    if (
        split_files
        and not spark.read.text(path, lineSep=line_sep)
        .where(HAS_UNCLOSED_QUOTE)
        .isEmpty()
    ):
        raise ValueError(
            f"{path} has a line break inside quotes, so its files can't be split"
        )
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    raw_fields = [
        StructField(field.name, StringType()) if field in numeric_fields else field
        for field in schema
    ]
    reader = spark.read.options(**READ_OPTIONS).options(
        multiLine=not split_files, nullValue=NULL_SENTINEL
    )
    rows = reader.csv(path, schema=StructType(raw_fields), lineSep=line_sep)
    return rows.withColumns({field.name: _number(field) for field in numeric_fields})


def _number(field: StructField) -> Column:
    value_sql = f"nullif(`{field.name}`, '')"
    if isinstance(field.dataType, IntegralType):
        value_sql = f"IF(contains({value_sql}, '.'), regexp_replace({value_sql}, '[.]0*$', ''), {value_sql})"
    return expr(f"CAST({value_sql} AS {field.dataType.simpleString()})")


def read_source_tables(
    spark: SparkSession, csv_dir: str, split_files: bool = False
) -> dict[str, DataFrame]:
    """Read the six source tables from `<csv_dir>/<table>.csv`, each of which may be a file or a directory."""
    return {
        name: read_csv(
            spark, f"{csv_dir}/{name}.csv", TABLE_SCHEMAS[name], split_files=split_files
        )
        for name in SOURCE_COLUMNS
    }


def read_event_log(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_sep: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Read an event log from CSV. If no schema is given, it is inferred, which costs an extra pass over the data."""
    if schema is not None:
        return read_csv(spark, path, schema, line_sep, split_files)
    timestamp_format = WRITE_OPTIONS["timestampNTZFormat"]
    reader = spark.read.options(
        **READ_OPTIONS, inferSchema=True, timestampNTZFormat=timestamp_format
    )
    inferred_schema = reader.csv(
        path, lineSep=line_sep, multiLine=not split_files
    ).schema
    fields_with_ntz = [
        (
            StructField(field.name, TimestampNTZType())
            if isinstance(field.dataType, TimestampType)
            else field
        )
        for field in inferred_schema
    ]
    return read_csv(spark, path, StructType(fields_with_ntz), line_sep, split_files)


def read_exported_log(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a 'parquet' or 'csv' log written by another job, regardless of column order.

    CSV column types are looked up by column name. If the log has no `event_id`, one is assigned from the row order,
    with files sorted by name.
    """
    if file_format == "parquet":
        rows = spark.read.parquet(path)
    elif file_format == "csv":
        header = spark.read.options(**READ_OPTIONS).csv(path).columns
        rows = read_csv(spark, path, build_schema(header))
    else:
        raise ValueError(f"A log is 'parquet' or 'csv', not {file_format!r}")
    if "event_id" in rows.columns:
        return rows
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    with_sort_keys = materialize(rows.withColumns(sort_keys))
    return (
        Ordering(with_sort_keys, [], list(sort_keys))
        .scan(with_sort_keys, event_id=position())
        .select("event_id", *rows.columns)
    )
