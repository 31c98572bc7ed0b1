"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries.

The queries define each job's expected output as simply as possible, using whole-partition windows and self-joins.
They are only suitable for small tables. The tests compare the Spark jobs' output against them.
"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, or null if it is not a valid `yyyy-MM-dd[ HH:mm:ss]`."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END"


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Return SQL for the fractional seconds between two timestamps."""
    return f"(date_diff('microsecond', {start}, {end}) / 1e6)"


STAY_LOG_CTES = f"""
log AS (SELECT *, {parse_timestamp_sql("timestamps")} AS ts FROM eventlog),
trace AS (
    SELECT *, row_number() OVER w AS pos, lag(activity) OVER w AS src, activity AS dst,
           lead(activity) OVER w AS next_activity, {elapsed_seconds_sql("lag(ts) OVER w", "ts")} AS gap_s
    FROM log WINDOW w AS (PARTITION BY stay_id ORDER BY ts NULLS LAST, event_id)
),
stays AS (
    SELECT stay_id, count(*) AS n_events,
           first(acuity ORDER BY event_id) FILTER (activity = 'Triage in the ED') AS acuity_case,
           first(disposition ORDER BY event_id) FILTER (activity = 'Discharge from the ED') AS disposition_case,
           min(ts) FILTER (activity = 'Enter the ED') AS arrival,
           max(ts) FILTER (activity = 'Discharge from the ED') AS departure,
           {elapsed_seconds_sql("arrival", "departure")} / 60 AS los_min
    FROM log GROUP BY stay_id
),
triaged AS (
    SELECT *, IF(acuity_case <= 2, 'High', 'Low') AS acuity_group,
           IF(los_min <= 500, 'Normal', 'Prolonged') AS los_group,
           IF(los_min <= 500, IF(acuity_case <= 2, 'Q1', 'Q2'), IF(acuity_case <= 2, 'Q4', 'Q3')) AS zone
    FROM stays WHERE acuity_case BETWEEN 1 AND 5
)"""


def timeline_cte(stays_table: str) -> str:
    """Return the `closed` and `timeline` CTEs: the occupancy after each arrival and departure in `stays_table`."""
    return f"""
closed AS (SELECT * FROM {stays_table} WHERE arrival <= departure),
timeline AS (
    SELECT *, (sum(delta) OVER (ORDER BY ts, stay_id, delta DESC))::BIGINT AS occupancy
    FROM (SELECT stay_id, 1 AS delta, arrival AS ts FROM closed UNION ALL SELECT stay_id, -1, departure FROM closed)
)"""


CROWDING_CTES = f"""{STAY_LOG_CTES}, {timeline_cte("triaged")},
peaks AS (
    SELECT closed.stay_id, max(occupancy) AS concurrency
    FROM closed JOIN timeline ON ts BETWEEN arrival AND departure GROUP BY ALL
),
crowding AS (
    SELECT *, (SELECT floor(quantile_cont(concurrency, 0.75))::BIGINT FROM peaks) AS threshold,
           concurrency >= (SELECT floor(quantile_cont(concurrency, 0.75)) FROM peaks) AS crowded_flag
    FROM triaged LEFT JOIN peaks USING (stay_id)
)"""

PATHWAY_LOG_CTES = f"""
trace AS (
    SELECT *, lag(activity) OVER w AS src, activity AS dst, lead(activity) OVER w AS next_activity,
           {elapsed_seconds_sql("ts", "lead(ts) OVER w")} AS next_gap_s
    FROM care_steps WINDOW w AS (PARTITION BY pathway, case_id ORDER BY ts NULLS LAST, step_id)
),
follows AS (
    SELECT pathway, src, dst, count(*) AS n, count(DISTINCT case_id) AS n_cases
    FROM trace WHERE src IS NOT NULL GROUP BY ALL
)"""


def timed_chart_sql(table: str) -> str:
    """Return a subquery that selects the chart table rows with a non-null `stay_id` and a valid timestamp `ts`."""
    return f"(SELECT *, {parse_timestamp_sql('charttime')} AS ts FROM {table} WHERE stay_id IS NOT NULL AND ts IS NOT NULL)"
