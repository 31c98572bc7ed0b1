"""Test helpers for comparing results and building small event logs."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from caseweave.operators.event_log import EventLog, as_event_log
from caseweave.plans.inputs_sql import STAY_LOG_CTES
from caseweave.sources.tables import create_small_df


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    actual_schema = result.schema.simpleString()
    expected_schema = schema.simpleString()
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_same_rows(result, to_tuples(expected))


def load_stay_traces(data_dir: str, stays_table: str = "stays") -> dict[int, list[str]]:
    """Return the trace of each stay in `stays_table` ('stays' or 'triaged'), keyed by stay id."""
    sql = f"SELECT stay_id, list(activity ORDER BY pos) FROM trace SEMI JOIN {stays_table} USING (stay_id) GROUP BY 1"
    return dict(to_tuples(run_sql(data_dir, f"WITH {STAY_LOG_CTES} {sql}")))


def make_event_log(
    spark: SparkSession, traces_by_process: dict[str, Sequence[Sequence[str]]]
) -> EventLog:
    """Build an event log from traces, with case key `(process, case_id)` and events one minute apart.

    A trace given as a string has one activity per character.
    """
    start = datetime.datetime(2024, 1, 1)
    rows = [
        (process, case_id, activity, start + datetime.timedelta(minutes=index))
        for process, traces in traces_by_process.items()
        for case_id, trace in enumerate(traces)
        for index, activity in enumerate(trace)
    ]
    events = create_small_df(
        spark, rows, "process string, case_id long, activity string, ts timestamp_ntz"
    )
    return as_event_log(events, ["process", "case_id"], "activity", "ts")
