"""DuckDB reference queries for the log cleaning and profiling jobs."""

from caseweave.plans.inputs_sql import (
    STAY_LOG_CTES,
    parse_timestamp_sql,
    elapsed_seconds_sql,
)
from caseweave.sources.schemas import COLUMN_TYPES, LOG_ATTRIBUTES

_NUMERIC_COLUMNS = [name for name in LOG_ATTRIBUTES if name in COLUMN_TYPES]
_STRING_COLUMNS = [
    name for name in ("activity", *LOG_ATTRIBUTES) if name not in COLUMN_TYPES
]

EVENTS_FROM_ARRIVAL = f"""
WITH {STAY_LOG_CTES}
SELECT event_id, stay_id, ts AS timestamps, activity FROM log JOIN stays USING (stay_id)
WHERE (ts < arrival) IS NOT TRUE"""

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)
RELOADED_LOG = f"SELECT * REPLACE ({parse_timestamp_sql('timestamps')} AS timestamps, {_EMPTY_AS_NULL}) FROM eventlog"

_NUMERIC_AS_STRING = ", ".join(
    f"IF({name} = 0, '0', regexp_replace({name}::VARCHAR, '[.]0$', '')) AS {name}"
    for name in _NUMERIC_COLUMNS
)
ATTRIBUTES_AS_TEXT = f"""
SELECT event_id, replace(replace(COLUMNS(* EXCLUDE (event_id)), 'nan', 'NaN'), 'inf', 'Infinity')
FROM (SELECT event_id, {_NUMERIC_AS_STRING} FROM eventlog)"""

EVENT_POSITIONS = f"""
WITH {STAY_LOG_CTES}
SELECT event_id, stay_id, ts AS timestamps, pos AS case_position,
       row_number() OVER (ORDER BY stay_id, pos) AS log_position,
       row_number() OVER (ORDER BY ts NULLS LAST, event_id) AS time_position
FROM trace"""

COLLAPSED_EVENTS = f"""
WITH {STAY_LOG_CTES}
SELECT min(event_id) AS event_id, stay_id, activity, ts AS timestamps, count(*) AS n_rows,
       string_agg(DISTINCT name, '|' ORDER BY name) AS names
FROM log GROUP BY stay_id, activity, ts, IF(ts IS NULL, log.event_id, NULL)"""

ACTIVITY_PROFILE = """
SELECT activity, sum(n)::BIGINT AS n_events, sum(n) / (SELECT count(*) FROM eventlog) AS event_share,
       count(*) AS n_cases, (SELECT count(DISTINCT stay_id) FROM eventlog) - count(*) AS cases_without,
       count(*) FILTER (n > 1) AS repeat_cases, max(n) AS max_per_case, quantile_cont(n, 0.5) AS median_per_case
FROM (SELECT activity, stay_id, count(*) AS n FROM eventlog GROUP BY ALL) GROUP BY 1"""

LOG_PROFILE = f"""
WITH {STAY_LOG_CTES}
SELECT (SELECT count(DISTINCT subject_id) FROM log) AS n_patients, count(*) AS n_cases,
       (SELECT count(*) FROM log) AS n_events, (SELECT count(DISTINCT activity) FROM log) AS n_activities,
       min(n) AS min_events, max(n) AS max_events,
       ((200 * sum(n) + count(*)) // (2 * count(*))) / 100 AS mean_events, quantile_cont(n, 0.5) AS median_events,
       min(s) AS min_duration_s, max(s) AS max_duration_s, avg(s) AS mean_duration_s,
       quantile_cont(s, 0.5) AS median_duration_s
FROM (SELECT count(*) AS n, {elapsed_seconds_sql("min(ts)", "max(ts)")} AS s FROM log GROUP BY stay_id)"""

# The exact counts that `approx_log_profile` estimates.
PERIOD_COUNTS = f"""
WITH {STAY_LOG_CTES}
SELECT period, count(*) AS n_events, count(DISTINCT stay_id) AS n_cases, count(DISTINCT subject_id) AS n_patients
FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period FROM log)
WHERE ts IS NOT NULL GROUP BY 1"""
