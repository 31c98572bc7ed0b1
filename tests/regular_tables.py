"""Test tables in which every stay has the same length. All stays are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from caseweave.activities import CHART_ACTIVITIES, DISCHARGE, ENTER, TRIAGE
from caseweave.sources.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS

EVENTS_PER_STAY = 40
N_PATHS = 3


def write_regular_tables(data_dir: Path, n_stays: int) -> str:
    """Write the six source tables and their `eventlog`. Each stay follows one of `N_PATHS` variants, one event per minute."""
    tables = {name: [] for name in [*SOURCE_COLUMNS, "eventlog"]}
    for stay_id in range(n_stays):
        ids = {"stay_id": stay_id, "subject_id": stay_id, "hadm_id": stay_id}
        timestamps = [
            f"2024-01-{stay_id % 28 + 1:02} 08:{minute:02}:00"
            for minute in range(EVENTS_PER_STAY)
        ]
        chart_tables = random.Random(stay_id % N_PATHS).choices(
            list(CHART_ACTIVITIES), k=EVENTS_PER_STAY - 3
        )
        stay_fields = ids | {
            "acuity": stay_id % 5 + 1,
            "disposition": ["HOME", "ADMITTED"][stay_id % 2],
        }
        tables["edstays"].append(
            stay_fields | {"intime": timestamps[0], "outtime": timestamps[-1]}
        )
        tables["triage"].append(
            stay_fields | {"chiefcomplaint": 'a "quoted",\nbroken line'}
        )
        for chart_table, timestamp in zip(chart_tables, timestamps[2:]):
            tables[chart_table].append(ids | {"charttime": timestamp})
        for index, activity in enumerate(
            [ENTER, TRIAGE, *map(CHART_ACTIVITIES.get, chart_tables), DISCHARGE]
        ):
            event = {
                "event_id": stay_id * EVENTS_PER_STAY + index,
                "activity": activity,
                "timestamps": timestamps[index],
            }
            tables["eventlog"].append(stay_fields | event)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
