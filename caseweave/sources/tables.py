"""Read input tables and write output tables."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from caseweave.concurrency import run_concurrently
from caseweave.sources.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS, require_schema
from caseweave.sources.storage import get_output_root, qualify_path, write_text
from caseweave.sources.versions import (
    APPEND_MARKER,
    SUCCESS_MARKER_OPTIONS,
    get_current_parts,
    next_version_path,
)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of `<name>.parquet`, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, check: bool = False
) -> DataFrame:
    """Read a table with its declared schema. If `check` is set, validate the file schema against it first."""
    path = get_table_path(data_dir, name)
    if check:
        require_schema(spark.read.parquet(path), TABLE_SCHEMAS[name], f"Table {name}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_sources(
    spark: SparkSession, data_dir: str, check: bool = False
) -> dict[str, DataFrame]:
    """Read the six source tables into a dict keyed by table name."""
    return run_concurrently(
        {
            name: partial(read_table, spark, data_dir, name, check)
            for name in SOURCE_COLUMNS
        }
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small local dataset. Uses Arrow so downstream plans don't need Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_stage(
    rows: DataFrame, output_dir: str, name: str, namespace: str | None = None
) -> DataFrame:
    """Replace the Parquet table `name` in `output_dir` and return the written table.

    If `namespace` is given, also register the table in the session catalog, creating the namespace if needed.
    """
    spark = rows.sparkSession
    path = next_version_path(spark, f"{output_dir}/{name}")
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
    if namespace is not None:
        _register_table(spark, namespace, name, rows.schema, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed_stage(
    rows: DataFrame, output_dir: str, name: str, key: str, n_buckets: int | None
) -> Iterator[str]:
    """Write a table like `write_stage`, bucketed by `key` if `n_buckets` is set, and yield its catalog name.

    Reading by that name allows joins and aggregations on `key` without a shuffle. The catalog entry is dropped on
    exit, but the files are kept. Input that is partitioned to match the buckets produces one file per bucket.
    """
    spark = rows.sparkSession
    table_name = f"caseweave_{uuid.uuid4().hex}"
    writer = rows.write.options(
        **SUCCESS_MARKER_OPTIONS,
        path=qualify_path(spark, next_version_path(spark, f"{output_dir}/{name}")),
    )
    (writer.bucketBy(n_buckets, key) if n_buckets else writer).saveAsTable(
        table_name, "parquet"
    )
    try:
        yield table_name
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})


def append_stage(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Atomically append `rows` to an output table and return the full table."""
    spark = rows.sparkSession
    path = next_version_path(spark, f"{output_dir}/{name}")
    write_text(spark, f"{path}/{APPEND_MARKER}", "")
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="append")
    return read_stage(spark, output_dir, name, rows.schema)


def read_stage(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the current rows of an output table."""
    paths = get_current_parts(spark, f"{output_dir}/{name}")
    if not paths:
        raise FileNotFoundError(f"No complete table {name} in {output_dir}")
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)


def _register_table(
    spark: SparkSession, namespace: str, name: str, schema: StructType, path: str
) -> None:
    table_name = f"{namespace}.{name}"
    namespace_dir = f"{get_output_root(spark)}/{namespace}.db"
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": namespace, "path": namespace_dir},
    )
    if spark.catalog.tableExists(table_name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": table_name, "path": qualify_path(spark, path)},
        )
    else:
        spark.catalog.createTable(
            table_name, qualify_path(spark, path), "parquet", schema
        )
