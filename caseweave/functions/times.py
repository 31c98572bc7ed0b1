"""Column expressions for timestamps without a time zone.

All timestamps are `timestamp_ntz`. These helpers use interval arithmetic only, because `date_trunc`,
`date_format` and `timestamp_diff` convert through the session time zone and shift timestamps that fall into a
daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_replace,
    substring,
    when,
)

from caseweave.functions.numbers import integer_divide

SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"

# Midnight on a Monday that precedes every valid timestamp, so that integer division always rounds down.
EPOCH_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def pad_date_only(text: Column) -> Column:
    """Append ' 00:00:00' to date-only strings and leave other strings unchanged."""
    return regexp_replace(text, r"\A(\d{4}-\d\d-\d\d)\z", "$1 00:00:00")


def parse_timestamp(col_name: str, strict: bool = False) -> Column:
    """Parse a column as `yyyy-MM-dd[ HH:mm:ss]`. Invalid values become null, or raise an error if `strict`.

    Spark's cast validates ranges but also accepts partial dates, whitespace and time zones, which the regex rejects.
    """
    text = col(f"`{col_name}`")
    parsed = when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(concat(lit("Unreadable time: "), text))),
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, len(TIMESTAMP_FORMAT))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp + expr(f"INTERVAL '{seconds}' SECOND")


def elapsed_time(start: Column, end: Column, unit: str = "second") -> Column:
    """Return the time from `start` to `end` in fractional units, negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_UNIT[unit]


def to_seconds_since_origin(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since `EPOCH_ORIGIN`."""
    return (timestamp - expr(EPOCH_ORIGIN)).cast("long")


def from_seconds_since_origin(seconds: Column) -> Column:
    """Convert seconds since `EPOCH_ORIGIN` to a timestamp. Inverse of `to_seconds_since_origin`."""
    return expr(EPOCH_ORIGIN) + seconds.cast("interval second")


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its `seconds`-long bucket. Weeks start on Monday."""
    return from_seconds_since_origin(
        integer_divide(to_seconds_since_origin(timestamp), seconds) * seconds
    )
