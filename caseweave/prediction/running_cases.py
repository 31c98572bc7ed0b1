"""State features for next-activity and remaining-time prediction. Future events are never used, to avoid leakage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, log1p

from caseweave.functions.times import elapsed_time
from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import last_known, previous

HISTORY_STATE_COLUMNS = (
    "activity",
    "activity_1_before",
    "activity_2_before",
    "activity_3_before",
)
PROGRESS_STATE_COLUMNS = ("acuity_so_far", "elapsed_band", "activity")


def with_history(log: EventLog) -> DataFrame:
    """Return the events with `HISTORY_STATE_COLUMNS`, padding lags before the start of the trace with ''."""
    for source_col, lag_col in zip(HISTORY_STATE_COLUMNS, HISTORY_STATE_COLUMNS[1:]):
        log = log.with_events(log.scan(**{lag_col: previous(col(source_col))}))
    return log.events.fillna("", list(HISTORY_STATE_COLUMNS))


def with_progress(log: EventLog) -> DataFrame:
    """Return the events with `PROGRESS_STATE_COLUMNS`. Events must occur at or after their stay's `arrival`.

    Time since arrival is binned on a log scale: the first bin is about 20 minutes wide and later bins are wider.
    """
    elapsed_minutes = elapsed_time(col("arrival"), col("ts"), "minute")
    state_exprs = {
        "acuity_so_far": coalesce("acuity", "_earlier_acuity", lit(0)),
        "elapsed_band": floor(2 * log1p(elapsed_minutes / 30)),
    }
    return (
        log.scan(_earlier_acuity=last_known(col("acuity")))
        .withColumns(state_exprs)
        .drop("_earlier_acuity")
    )
