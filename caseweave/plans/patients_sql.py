"""DuckDB reference queries for the patient-level jobs."""

from caseweave.plans.inputs_sql import (
    STAY_LOG_CTES,
    elapsed_seconds_sql,
    timed_chart_sql,
)

_VISITS_CTES = f"""{STAY_LOG_CTES},
visits AS (
    SELECT stay_id, arrival, departure, min(subject_id) AS subject_id, min(hadm_id) AS hadm_id
    FROM log JOIN stays USING (stay_id) GROUP BY ALL
),
proper AS (FROM visits WHERE subject_id IS NOT NULL AND arrival < departure)"""

RETURN_VISITS = f"""
WITH {_VISITS_CTES}
SELECT v.stay_id, v.subject_id, count(*) FILTER ((o.arrival, o.stay_id) <= (v.arrival, v.stay_id)) AS visit_no,
       min({elapsed_seconds_sql("o.departure", "v.arrival")}) FILTER (o.departure <= v.arrival) / 3600 AS hours_since,
       coalesce(hours_since <= 72, false) AS is_return,
       count(*) FILTER (o.arrival < v.arrival AND v.arrival <= o.arrival + INTERVAL 720 HOUR) AS prior_30d
FROM proper v JOIN proper o USING (subject_id) GROUP BY 1, 2"""

CARE_EPISODES = f"""
WITH RECURSIVE {_VISITS_CTES},
links AS MATERIALIZED (
    SELECT a.stay_id AS src, b.stay_id AS dst FROM visits a JOIN visits b USING (hadm_id)
    UNION
    SELECT a.stay_id, b.stay_id FROM proper a JOIN proper b USING (subject_id)
    WHERE a.arrival <= b.departure + INTERVAL 72 HOUR AND b.arrival <= a.departure + INTERVAL 72 HOUR
),
reached(origin, stay_id) AS (
    SELECT stay_id, stay_id FROM visits WHERE stay_id NOT IN (SELECT src FROM links WHERE dst < src)
    UNION SELECT origin, dst FROM reached JOIN links ON src = stay_id WHERE origin < dst
)
SELECT *, count(*) OVER (PARTITION BY episode_id) AS episode_size
FROM (SELECT stay_id, min(origin) AS episode_id FROM reached GROUP BY 1)"""

VITALS_AROUND_DISPENSATIONS = f"""
WITH doses AS (SELECT stay_id, ts, count(*) AS n_rows FROM {timed_chart_sql("pyxis")} GROUP BY ALL),
checks AS (SELECT stay_id, ts, max(heartrate) AS heartrate FROM {timed_chart_sql("vitalsign")} GROUP BY ALL)
SELECT d.stay_id, d.ts AS dispensed_at, n_rows, b.ts AS before_at, b.heartrate AS heartrate_before,
       a.ts AS after_at, a.heartrate AS heartrate_after
FROM doses d
ASOF LEFT JOIN checks b ON b.stay_id = d.stay_id AND d.ts >= b.ts
ASOF LEFT JOIN checks a ON a.stay_id = d.stay_id AND d.ts < a.ts"""
