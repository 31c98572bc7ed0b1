"""Small test tables with many ties, nulls, duplicates and skewed keys. All values are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType
from pyspark.sql.pandas.types import to_arrow_schema

from caseweave.activities import (
    ACTIVITIES,
    DISCHARGE,
    DISPENSATION,
    ENTER,
    RECONCILIATION,
    TRIAGE,
    VITAL_SIGN_CHECK,
)
from caseweave.sources.schemas import TABLE_SCHEMAS, build_schema

SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": build_schema(
        ["event_id", "ts", "user_id", "event_type"], user_id=LongType()
    ),
}

# IDs large enough to collide if cast to double, and the night daylight saving time starts in the test time zone.
BIG_ID = 2**60
DST_TRANSITION_NIGHT = datetime.datetime(2024, 3, 10, 1, 0)

# Intentionally malformed timestamps and edge-case values.
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-02-30",
    " 2024-03-10",
    "2024-03-10T01:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10\n",
]
TEXTS = [
    None,
    "",
    " padded ",
    "007",
    'say "ah", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "é€😀",
    "HOME",
]
DOUBLES = [
    None,
    0.0,
    -0.0,
    0.5,
    37.0,
    98.6,
    986.0,
    float("nan"),
    float("inf"),
    float("-inf"),
]

NETS = {
    "line": [
        (ENTER, ["source"], ["a"]),
        (TRIAGE, ["a", "a", None], ["b"]),
        (DISCHARGE, ["b"], ["sink"]),
    ],
    "fork": [
        (ENTER, ["source"], ["a", "b"]),
        (VITAL_SIGN_CHECK, ["a"], ["a"]),
        (DISPENSATION, ["b"], ["c"]),
        (RECONCILIATION, ["c"], ["b"]),
        (DISCHARGE, ["a", "c"], ["sink"]),
    ],
    "silent": [
        (None, ["source"], ["a", "b"]),
        (VITAL_SIGN_CHECK, ["a"], ["c"]),
        (None, ["c"], ["a"]),
        (None, ["a"], ["c"]),
        (ENTER, ["b"], ["d"]),
        (VITAL_SIGN_CHECK, ["d"], ["e"]),
        (DISPENSATION, ["e"], ["d"]),
        (DISCHARGE, ["c", "e"], ["sink"]),
        (None, ["source"], ["sink"]),
    ],
    "unbounded": [
        (ENTER, ["source"], ["a"]),
        (VITAL_SIGN_CHECK, ["a"], ["a", "b"]),
        (DISPENSATION, ["b"], []),
        (DISCHARGE, ["a"], ["sink"]),
    ],
    "dead end's net": [(ENTER, ["source"], ["a"]), (DISCHARGE, ["b"], ["sink"])],
}


def write_table(
    data_dir: Path, table_name: str, rows: list[dict], part: str | None = None
) -> None:
    """Write rows as a single Parquet file or, if `part` is given, as a part file in the table's directory."""
    path = Path(data_dir) / f"{table_name}.parquet"
    if part is not None:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_empty_tables(data_dir: Path) -> str:
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


def write_messy_tables(data_dir: Path, seed: int = 0) -> str:
    for table_name, rows in MessyRowGenerator(seed).tables().items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


class MessyRowGenerator:
    """Generate random rows. Timestamps fall on a ten-minute grid, so ties and exact boundary values are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        row_counts = {
            "triage": 40,
            "vitalsign": 150,
            "medrecon": 60,
            "pyxis": 90,
            "diagnosis": 40,
        }
        transitions = [
            (net, *transition) for net, rows in NETS.items() for transition in rows
        ]
        return {
            "edstays": self.with_repeats([self.stay("edstays") for _ in range(36)]),
            **{
                name: self.with_repeats([self.chart_row(name) for _ in range(n_rows)])
                for name, n_rows in row_counts.items()
            },
            "stay_revisions": self.with_repeats(
                [self.revision(index) for index in range(30)]
            ),
            "eventlog": self.event_log(),
            "care_steps": self.care_steps(),
            "care_nets": [
                dict(zip(SCHEMAS["care_nets"].names, (index, *row)))
                for index, row in enumerate(transitions)
            ],
            "events": self.with_repeats([self.user_event() for _ in range(150)]),
            "source_lines": [],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def time(self, min_tick: int, max_tick: int) -> datetime.datetime:
        return DST_TRANSITION_NIGHT + datetime.timedelta(
            minutes=10 * self.random.randint(min_tick, max_tick)
        )

    def time_text(self, min_tick: int, max_tick: int) -> str | None:
        if self.random.random() < 0.08:
            return self.pick(*INVALID_TIMESTAMPS)
        return str(self.time(min_tick, max_tick)).removesuffix(
            self.pick("", " 00:00:00")
        )

    def row(self, table_name: str, **overrides) -> dict:
        values_by_type = {
            StringType(): TEXTS,
            DoubleType(): DOUBLES,
            IntegerType(): [None, 1, 1, 2, 3, 3, 5, 9],
        }
        random_values = {
            field.name: self.pick(*values_by_type.get(field.dataType, [None]))
            for field in SCHEMAS[table_name]
        }
        subject_id = self.pick(None, 0, 0, *range(BIG_ID, BIG_ID + 5))
        return {**random_values, "subject_id": subject_id, **overrides}

    def stay(self, table_name: str, **overrides) -> dict:
        stay_fields = {
            "stay_id": self.pick(None, None, *range(BIG_ID, BIG_ID + 24)),
            "hadm_id": self.pick(None, BIG_ID, BIG_ID + 1),
            "intime": self.time_text(-8, 12),
            "outtime": self.time_text(2, 66),
        }
        return self.row(table_name, **{**stay_fields, **overrides})

    def chart_row(self, table_name: str) -> dict:
        stay_id = self.pick(None, *[BIG_ID + 1] * 14, *range(BIG_ID, BIG_ID + 28))
        return self.row(table_name, stay_id=stay_id, charttime=self.time_text(-12, 60))

    def revision(self, index: int) -> dict:
        metadata = {
            "revision_id": BIG_ID + index,
            "revised_at": self.time(5, 8),
            "stay_id": BIG_ID + self.random.randint(12, 27),
        }
        return self.pick(
            {**metadata, "is_deleted": True},
            *[self.stay("stay_revisions", **metadata, is_deleted=False)] * 3,
        )

    def event_log(self) -> list[dict]:
        events = []
        for stay in range(80):
            start = self.pick(
                0, 0, 0, 432, 4_320, -1_500, -2_500
            ) + self.random.randint(-8, 40)
            end = start + self.pick(-2, 0, 6, 12, 24, 50, 51, 200)
            ids = {
                "stay_id": BIG_ID + stay,
                "subject_id": self.pick(None, *[0] * 6, *range(1, 12)),
                "hadm_id": self.pick(*[None] * 20, *range(20)),
            }
            milestones = [
                (ENTER, start, start),
                (TRIAGE, start, start + 1),
                (DISCHARGE, end, end),
            ]
            steps = [step for step in milestones if self.random.random() < 0.93]
            labels = [
                *ACTIVITIES,
                *[VITAL_SIGN_CHECK, DISPENSATION] * 4,
                "vital sign check ",
                "a,b",
                "é",
                "",
            ]
            n_extra_events = 260 if stay == 7 else self.pick(0, 0, 1, 2, 4, 15)
            steps += [
                (self.pick(*labels), start - 1, max(start, end) + 1)
                for _ in range(n_extra_events)
            ]
            for activity, min_tick, max_tick in steps:
                disposition = self.pick(
                    "HOME", "HOME", "ADMITTED", "ADMITTED", "home", None
                )
                timestamp = self.time_text(min_tick, max_tick)
                events.append(
                    self.row(
                        "eventlog",
                        **ids,
                        activity=activity,
                        timestamps=timestamp,
                        disposition=disposition,
                    )
                )
                if stay == 7 and activity == TRIAGE:
                    events[-1]["acuity"] = 2
        events_with_ids = [
            {**event, "event_id": BIG_ID + index}
            for index, event in enumerate(self.with_repeats(events))
        ]
        return self.random.sample(events_with_ids, len(events_with_ids))

    def care_steps(self) -> list[dict]:
        traces = [("orderly", self.pick("abcd", "acbd", "aed")) for _ in range(30)]
        traces += [
            ("lone", "x"),
            ("noisy", self.random.choices(["a", "b", "c", "A", "a,b", ""], k=120)),
        ]
        traces += [
            ("noisy", self.random.choices("abcdéfg", k=self.pick(1, 2, 4)))
            for _ in range(10)
        ]
        steps = [
            {
                "pathway": pathway,
                "case_id": case % 30,
                "activity": activity,
                "ts": (
                    self.pick(None, *[self.time(0, 20)] * 9)
                    if pathway == "noisy"
                    else self.time(3 * index, 3 * index + 2)
                ),
            }
            for case, (pathway, trace) in enumerate(traces)
            for index, activity in enumerate(trace)
        ]
        return [
            {**step, "step_id": step_id}
            for step_id, step in enumerate(self.random.sample(steps, len(steps)))
        ]

    def user_event(self) -> dict:
        timestamp = self.time(-20, 20) + datetime.timedelta(
            microseconds=self.pick(0, 1, 500_000)
        )
        return {
            "event_id": self.random.randint(1, 9),
            "ts": self.pick(None, *[timestamp] * 9),
            "user_id": self.pick(None, 1, 1, 1, 2, 3, 4, 5),
            "event_type": self.pick(None, "view", "view", "View", "click", ""),
        }
