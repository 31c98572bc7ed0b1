"""Tests for CSV ingestion. The input lines are synthetic, and many are deliberately malformed."""

import random
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from caseweave.plans.building import load_source_csv
from caseweave.sources.deliveries import (
    RECORD_SCHEMA,
    load_deliveries,
    parse_deliveries,
)
from caseweave.sources.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from caseweave.sources.tables import read_stage, create_small_df
from tests.helpers import assert_same_rows

INTEGER_BITS = {"int": 32, "bigint": 64}


def split_record(line: str) -> list[str | None] | None:
    """Split an RFC 4180 record into fields with a state machine. Return None if the quoting is malformed."""
    fields, state = [None], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, None], "start"
        elif state == "start" and char == '"':
            fields[-1], state = "", "quoted"
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            fields[-1], state = (fields[-1] or "") + char, "bare"
    return None if state == "quoted" else fields


def reference_parse_line(table: str, line: str) -> tuple[str, dict]:
    if table not in SOURCE_COLUMNS:
        return "unknown_table", {}
    fields = split_record(line)
    if fields is None or len(fields) != len(SOURCE_COLUMNS[table]):
        return "bad_shape", {}
    record = dict(zip(SOURCE_COLUMNS[table], fields))
    for name, text in record.items():
        dtype = RECORD_SCHEMA[name].dataType.simpleString()
        if text is None or dtype == "string":
            continue
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return "bad_number", {}
        record[name] = float(text) if dtype == "double" else int(Decimal(text))
        if dtype in INTEGER_BITS and (
            record[name] != Decimal(text)
            or not -(2 ** (INTEGER_BITS[dtype] - 1))
            <= record[name]
            < 2 ** (INTEGER_BITS[dtype] - 1)
        ):
            return "bad_number", {}
    return "loaded", record


def expected_rows(lines: list[tuple]) -> list[tuple]:
    parsed = [
        (line_id, table, *reference_parse_line(table, line))
        for line_id, table, _, line_no, line in lines
        if line_no != 1
    ]
    return [
        (line_id, table, status, *map(record.get, RECORD_SCHEMA.names))
        for line_id, table, status, record in parsed
    ]


def make_delivery(spark, lines: list[tuple]):
    return create_small_df(spark, lines, TABLE_SCHEMAS["source_lines"])


def test_loads_realistic_deliveries(spark, medium_dir, tmp_path):
    lines = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/source_lines.parquet").to_pylist()
    ]
    assert_same_rows(
        load_source_csv(spark, medium_dir, str(tmp_path)), expected_rows(lines)
    )
    for table in SOURCE_COLUMNS:
        assert (
            read_stage(spark, tmp_path, table).drop("line_id").schema
            == TABLE_SCHEMAS[table]
        )


def test_classifies_parse_errors(spark):
    expected_statuses = {
        '1,2,3.0000,"a,""b""\n",9,""': "loaded",
        '"1",-9223372036854775808,-0, a\\,,': "loaded",
        f'1,2,3,"{chr(34) * 200_000}",9,t': "loaded",
        "": "bad_shape",
        "1,2,3,a,9": "bad_shape",
        "1,2,3,a,9,t,": "bad_shape",
        '1,2,3,a,9,"open': "bad_shape",
        '1,2,3,a"b,9,t': "bad_shape",
        '1,2,3,"a"b,9,t': "bad_shape",
        "1,2,3.5,a,9,t": "bad_number",
        "1,2, 3,a,9,t": "bad_number",
        '1,2,"",a,9,t': "bad_number",
        "1,2,2147483648,a,9,t": "bad_number",
        "1,2,٣,a,9,t": "bad_number",
    }
    lines = [
        (line_id, "diagnosis", "d.csv", 2, line)
        for line_id, line in enumerate(expected_statuses)
    ]
    assert (
        dict(
            parse_deliveries(make_delivery(spark, lines))
            .select("line", "status")
            .collect()
        )
        == expected_statuses
    )


def test_random_records_match_reference_parser(spark):
    rng = random.Random(0)
    valid_values = ["", "1", "-7", '"3"', "4.000", "007"]
    edge_cases = [
        '""',
        '"a,b"',
        '"x""y"',
        '"\n"',
        "1.5",
        "1e3",
        "+1",
        ".5",
        "5.",
        " ",
        '"',
        'a"',
        "é😀",
        "1\n",
        "9" * 19,
        "a,b",
    ]
    lines = []
    for line_id in range(3_000):
        table = rng.choice([*SOURCE_COLUMNS, "Triage"])
        fields = [
            rng.choice(valid_values if rng.random() < 0.85 else edge_cases)
            for _ in SOURCE_COLUMNS[table.lower()]
        ]
        lines.append((line_id, table, "f.csv", rng.randint(1, 30), ",".join(fields)))
    parsed_df = parse_deliveries(make_delivery(spark, lines)).select(
        "line_id", "table_name", "status", "record.*"
    )
    assert_same_rows(parsed_df, expected_rows(lines))


def test_rerun_loads_only_new_lines(spark, tmp_path):
    initial_lines = [
        (1, "diagnosis", "a.csv", 1, "header"),
        (2, "diagnosis", "a.csv", 2, "1,2,1,x,9,t"),
        (3, "pyxis", "b.csv", 7, "1"),
    ]
    all_lines = [*initial_lines, (4, "diagnosis", "c.csv", 2, "1,2,1,x,9,t")]
    load_deliveries(make_delivery(spark, initial_lines), str(tmp_path))
    assert_same_rows(
        load_deliveries(make_delivery(spark, all_lines), str(tmp_path)),
        expected_rows(all_lines),
    )
    assert_same_rows(
        read_stage(spark, tmp_path, "quarantine"),
        [(3, "pyxis", "b.csv", 7, "1", "bad_shape")],
    )


@pytest.mark.parametrize(
    "line, fields", [("a,,b", ["a", None, "b"]), ('"",""""', ["", '"']), ('"a"b', None)]
)
def test_split_record_handles_nulls_and_quoting(line, fields):
    assert split_record(line) == fields
