"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from caseweave.plans.building_sql import build_log_ctes
from caseweave.plans.conformance_sql import CARE_REPLAY_CTES
from caseweave.plans.inputs_sql import (
    PATHWAY_LOG_CTES,
    STAY_LOG_CTES,
    timed_chart_sql,
    timeline_cte,
)

INGESTED_EVENTS = f"""
WITH {STAY_LOG_CTES}
SELECT event_id, stay_id, activity, ts AS timestamps, ts::DATE AS event_date,
       CASE WHEN ts IS NOT NULL THEN 'stored' WHEN log.timestamps IS NULL THEN 'no_time' ELSE 'bad_time' END AS status
FROM log"""

CHART_EVENTS = f"""
WITH {build_log_ctes()}
SELECT stay_id, subject_id, timestamps, activity, heartrate, name
FROM charted SEMI JOIN valid USING (stay_id) WHERE NOT is_cut"""

HOURLY_ACTIVITY = f"""
WITH {STAY_LOG_CTES}
SELECT date_trunc('hour', ts) AS hour_start, activity, count(*) AS n_events, count(DISTINCT stay_id) AS n_cases
FROM log WHERE ts IS NOT NULL GROUP BY ALL"""

CASE_STATES = f"""
WITH {STAY_LOG_CTES},
newest AS (
    SELECT stay_id, max(ts) AS last_time, arg_max(activity, pos) AS last_activity
    FROM trace WHERE ts IS NOT NULL GROUP BY 1
)
SELECT stay_id, n_events, arrival, departure, acuity_case, last_time, last_activity,
       CASE WHEN departure IS NOT NULL THEN 'discharged' WHEN arrival IS NULL THEN 'unknown'
            WHEN last_time > arrival + INTERVAL 500 MINUTE THEN 'overdue' ELSE 'open' END AS status
FROM stays LEFT JOIN newest USING (stay_id)"""

QUARTER_HOUR_CENSUS = f"""
WITH {STAY_LOG_CTES}, {timeline_cte("stays")}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period_start, count(*) FILTER (delta = 1) AS n_arrivals,
       count(*) FILTER (delta = -1) AS n_departures, last(occupancy ORDER BY ts, stay_id, delta DESC) AS census
FROM timeline GROUP BY 1"""

PATHWAY_MAPS = f"WITH {PATHWAY_LOG_CTES} SELECT * FROM follows"

CONFORMANCE_ALERTS = f"""
WITH {CARE_REPLAY_CTES}
SELECT net, stay_id, event_id, activity, pos AS position
FROM (SELECT net, stay_id, min(pos) AS pos FROM tokens WHERE balance < 0 GROUP BY ALL)
JOIN trace USING (stay_id, pos)"""

DISPENSATION_FOLLOWUPS = f"""
SELECT d.stay_id, d.ts AS dispensed_at, count(DISTINCT c.ts) AS n_checks, min(c.ts) AS first_check_at
FROM {timed_chart_sql("pyxis")} d
LEFT JOIN {timed_chart_sql("vitalsign")} c ON c.stay_id = d.stay_id AND c.ts > d.ts AND c.ts <= d.ts + INTERVAL 60 MINUTE
GROUP BY 1, 2"""

MONITORING_SESSIONS = f"""
WITH marked AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY stay_id ORDER BY ts) + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM {timed_chart_sql("vitalsign")}
)
SELECT stay_id, first_at, max(ts) AS last_at, count(*) AS n_checks, max(heartrate) AS max_heartrate
FROM (SELECT *, max(IF(opens, ts, NULL)) OVER (PARTITION BY stay_id ORDER BY ts) AS first_at FROM marked)
GROUP BY 1, 2"""
